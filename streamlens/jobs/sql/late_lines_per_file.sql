-- Lines, timed lines and lines later than one minute per landed file (DuckDB).
SELECT file_name, count(*) AS lines, count(ts) AS timed_lines,
       count(*) FILTER (WHERE ts < (arrival_ts AT TIME ZONE 'UTC') - INTERVAL 1 MINUTE) AS late_lines
FROM ({{follower_rows}}) GROUP BY file_name
