-- The twenty sensor message keys with the most records and their share (DuckDB).
WITH c AS (
  SELECT CASE WHEN key IS NOT NULL THEN decode(key) END AS key, count(*) AS records
  FROM sensor_messages GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC NULLS LAST) AS INTEGER) AS rank, key, records,
       records / (SELECT count(*) FROM sensor_messages) AS share
FROM c QUALIFY rank <= 20
