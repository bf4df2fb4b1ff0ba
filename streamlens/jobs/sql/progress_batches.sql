-- Progress events, one per (runId, batchId), with state totals (DuckDB).
WITH p AS (
  SELECT json_extract_string(body, '$.id') AS id, json_extract_string(body, '$.runId') AS run_id,
         json_extract_string(body, '$.name') AS name,
         try_cast(json_extract_string(body, '$.batchId') AS BIGINT) AS batch_id,
         try_cast(json_extract_string(body, '$.numInputRows') AS BIGINT) AS input_rows,
         try_cast(json_extract_string(body, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_ms,
         try_cast(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS ts,
         body
  FROM progress_events WHERE kind = 'progress'
),
d AS (
  SELECT * FROM p WHERE batch_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY body) = 1
)
SELECT id, run_id, name, batch_id, input_rows, trigger_ms, ts,
  (SELECT max(try_cast(json_extract_string(s, '$.numRowsTotal') AS BIGINT))
     FROM unnest(json_extract(body, '$.stateOperators[*]')) AS u(s)) AS state_rows,
  coalesce((SELECT sum(try_cast(json_extract_string(s, '$.numRowsDroppedByWatermark') AS BIGINT))
     FROM unnest(json_extract(body, '$.stateOperators[*]')) AS u(s)), 0) AS dropped
FROM d
