-- Offset range and missing offsets per topic partition, both record tables (DuckDB).
WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM sensor_messages
    UNION ALL SELECT topic, "partition", "offset" FROM company_messages)
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM o GROUP BY ALL
