-- Mean followers per one-minute window over rows with a time (DuckDB).
SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end,
       avg(followers) AS avg_followers
FROM ({{follower_rows}}) WHERE ts IS NOT NULL GROUP BY ALL
