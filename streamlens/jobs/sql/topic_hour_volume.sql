-- Records, payload bytes and empty payloads per topic and arrival hour (DuckDB).
WITH r AS (
  SELECT topic, "timestamp", value FROM sensor_messages
  UNION ALL SELECT topic, "timestamp", value FROM company_messages
)
SELECT topic, date_trunc('hour', ("timestamp" AT TIME ZONE 'UTC')) AS hour_start, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM r GROUP BY ALL
