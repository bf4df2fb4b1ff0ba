-- Change between consecutive follower observations per company (DuckDB).
WITH r AS (
  SELECT company, ts, followers FROM ({{follower_rows}})
  WHERE ts IS NOT NULL AND company IS NOT NULL AND followers IS NOT NULL
)
SELECT company, ts, followers,
       CAST(followers - lag(followers) OVER (PARTITION BY company ORDER BY ts, followers) AS INTEGER) AS delta
FROM r
