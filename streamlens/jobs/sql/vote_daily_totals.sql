-- Daily vote total per party as written (DuckDB).
SELECT time_bucket(INTERVAL 1 DAY, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 DAY, ts, TIMESTAMP '1970-01-01') + INTERVAL 1 DAY AS window_end,
       political_party, CAST(sum(votes) AS BIGINT) AS total_votes
FROM ({{vote_rows_timed}}) WHERE ts IS NOT NULL GROUP BY ALL
