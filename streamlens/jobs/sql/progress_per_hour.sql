-- Batches, input rows and largest state per query name and UTC hour (DuckDB).
SELECT name, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS batches,
       CAST(sum(input_rows) AS BIGINT) AS input_rows, max(state_rows) AS max_state_rows
FROM ({{progress_batches}}) WHERE ts IS NOT NULL GROUP BY ALL
