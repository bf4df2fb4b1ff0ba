-- Per-minute means of windows closed by a one-minute watermark (DuckDB).
SELECT * FROM ({{follower_minute_means}})
WHERE window_end <= (SELECT date_trunc('millisecond', max(ts)) - INTERVAL 1 MINUTE
                     FROM ({{follower_rows}}) WHERE ts IS NOT NULL)
