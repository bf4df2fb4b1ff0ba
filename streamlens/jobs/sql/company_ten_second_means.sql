-- Mean followers per company and 10-second window, final windows only (DuckDB).
WITH r AS (SELECT * FROM ({{follower_rows}}) WHERE ts IS NOT NULL)
SELECT time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND AS window_end,
       company, avg(followers) AS avg_followers
FROM r GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND
       <= (SELECT date_trunc('millisecond', max(ts)) - INTERVAL 10 SECOND FROM r)
