-- Latest employees and followers, and the hires, of every company under one name (DuckDB).
WITH m AS (SELECT company, employees, ts FROM ({{company_rows}}) WHERE topic IN ('company', 'topic_x1', 'topic_x2', 'topic_x3')),
rows AS (
  SELECT company, 'm' AS kind, employees AS value, ts, NULL AS employee_name FROM m
  UNION ALL SELECT company, 'f', followers, ts, NULL FROM ({{follower_rows}})
  UNION ALL SELECT company, 'h', NULL, ts, employee_name FROM ({{hire_lines_typed}})
),
named AS (
  SELECT * REPLACE (lower(regexp_replace(nfc_normalize(company), '^\s+|\s+$', '', 'g')) AS company) FROM rows
  WHERE trim(company, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
newest AS (
  SELECT company, kind, value, ts FROM named WHERE value IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, kind ORDER BY ts DESC, value DESC) = 1
),
hires AS (
  SELECT company, count(*) AS hires, max(ts) AS last_hire
  FROM (SELECT DISTINCT company, employee_name, ts FROM named WHERE kind = 'h') GROUP BY company
)
SELECT c.company, e.value AS employees, e.ts AS employees_at, f.value AS followers, f.ts AS followers_at,
       coalesce(h.hires, 0) AS hires, h.last_hire
FROM (SELECT DISTINCT company FROM named) c
LEFT JOIN newest e ON e.company = c.company AND e.kind = 'm'
LEFT JOIN newest f ON f.company = c.company AND f.kind = 'f'
LEFT JOIN hires h ON h.company = c.company
