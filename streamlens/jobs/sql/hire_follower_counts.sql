-- Followers before each hire and within the hour after it (DuckDB).
WITH f AS (
  SELECT company, ts, max(followers) AS followers FROM ({{follower_rows}})
  WHERE company IS NOT NULL AND ts IS NOT NULL AND followers IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT DISTINCT company, employee_name, ts AS hire_ts FROM ({{hire_lines_typed}})
  WHERE company IS NOT NULL AND ts IS NOT NULL
),
found AS (
  SELECT h.*,
         (SELECT arg_max(f.followers, f.ts) FROM f WHERE f.company = h.company AND f.ts < h.hire_ts) AS followers_before,
         (SELECT arg_max(f.followers, f.ts) FROM f
          WHERE f.company = h.company AND f.ts BETWEEN h.hire_ts AND h.hire_ts + INTERVAL 1 HOUR) AS followers_after
  FROM h
)
SELECT *, CAST(followers_after AS BIGINT) - followers_before AS change FROM found
