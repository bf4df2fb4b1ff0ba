-- One row per record and signal field of every decodable sensor payload
-- (DuckDB). Signal keys are the JSON field names other than TimeStamp;
-- a name written twice gives two rows, each with its own value.
WITH objs AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival_time, decode(value) AS v
  FROM sensor_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
),
fields AS (
  SELECT o.topic, o."partition", o."offset", o.arrival_time,
         json_extract_string(o.v, '$.TimeStamp') AS raw_time,
         e.key AS signal_key, json_extract_string(e.value, '$') AS raw_reading
  FROM objs o, json_each(o.v) e
  WHERE e.key <> 'TimeStamp'
),
typed AS (
  SELECT *, trim(raw_reading, E' \t\r\n') AS t FROM fields
)
SELECT topic, "partition", "offset", arrival_time, signal_key, raw_reading,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN try_cast(trunc(try_cast(t AS DECIMAL(38, 18))) AS INTEGER) END AS reading,
       CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN try_cast(replace(raw_time, 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
              THEN try_cast(try_cast(raw_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
       END AS event_time
FROM typed
