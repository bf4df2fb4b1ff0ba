-- Runs that failed or never reported an end (DuckDB).
WITH r AS ({{progress_runs}}),
last AS (SELECT run_id, max(batch_id) AS last_batch FROM ({{progress_batches}}) GROUP BY run_id)
SELECT r.run_id, r.query_id,
       CASE WHEN NOT r.ended THEN 'unfinished' ELSE 'failed' END AS outcome,
       l.last_batch, r.error AS exception
FROM r LEFT JOIN last l USING (run_id)
WHERE NOT r.ended OR r.error IS NOT NULL
