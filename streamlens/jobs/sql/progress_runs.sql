-- Per query run: batches, input and dropped rows, largest state, end state (DuckDB).
WITH ev AS (
  SELECT kind, json_extract_string(body, '$.id') AS id, json_extract_string(body, '$.runId') AS run_id,
         json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.exception') AS exception
  FROM progress_events
),
runs AS (
  SELECT run_id, max(id) AS query_id, max(name) AS name, bool_or(kind = 'terminated') AS ended,
         max(exception) FILTER (WHERE kind = 'terminated') AS error
  FROM ev WHERE run_id IS NOT NULL GROUP BY run_id
),
b AS (
  SELECT run_id, count(*) AS batches, sum(input_rows) AS input_rows, sum(dropped) AS dropped_rows,
         max(state_rows) AS max_state_rows
  FROM ({{progress_batches}}) GROUP BY run_id
)
SELECT r.run_id, r.query_id, r.name, CAST(coalesce(b.batches, 0) AS BIGINT) AS batches,
       CAST(coalesce(b.input_rows, 0) AS BIGINT) AS input_rows,
       CAST(coalesce(b.dropped_rows, 0) AS BIGINT) AS dropped_rows, b.max_state_rows, r.ended, r.error
FROM runs r LEFT JOIN b USING (run_id)
