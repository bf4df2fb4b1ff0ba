-- Periods of equal employee counts per company (DuckDB).
WITH c AS (
  SELECT company, ts, max(employees) AS employees FROM ({{company_topic_rows}})
  WHERE company IS NOT NULL AND employees IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
changes AS (
  SELECT * FROM c
  QUALIFY employees IS DISTINCT FROM lag(employees) OVER (PARTITION BY company ORDER BY ts)
)
SELECT company, ts AS valid_from, lead(ts) OVER (PARTITION BY company ORDER BY ts) AS valid_to, employees FROM changes
