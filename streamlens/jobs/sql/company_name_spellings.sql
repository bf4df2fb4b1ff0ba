-- Company names written more than one way across the three sources (DuckDB).
WITH names AS (
  SELECT company FROM ({{company_rows}})
  UNION ALL SELECT company FROM ({{follower_rows}})
  UNION ALL SELECT company FROM ({{hire_lines_typed}})
),
n AS (
  SELECT company, lower(regexp_replace(nfc_normalize(company), '^\s+|\s+$', '', 'g')) AS norm_name
  FROM names WHERE company IS NOT NULL
)
SELECT norm_name, count(DISTINCT company) AS variants, count(*) AS records
FROM n GROUP BY norm_name HAVING count(DISTINCT company) >= 2
