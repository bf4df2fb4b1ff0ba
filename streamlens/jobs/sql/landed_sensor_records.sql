-- Every sensor record with key and value as text (DuckDB).
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM sensor_messages
