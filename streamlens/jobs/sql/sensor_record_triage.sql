-- Class of every sensor record, first matching rule wins (DuckDB).
WITH recs AS (
  SELECT row_number() OVER () AS rid, topic, "partition", "offset", "timestamp" AS arrival,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM sensor_messages
),
marked AS (
  SELECT *, coalesce(v IS NOT NULL AND json_valid(v), false) AS valid_json FROM recs
),
objs AS (
  SELECT *, CASE WHEN valid_json THEN json_type(v::JSON) = 'OBJECT' ELSE false END AS is_obj FROM marked
),
fields AS (
  SELECT o.rid, e.key, json_extract_string(e.value, '$') AS raw,
         trim(json_extract_string(e.value, '$'), E' \t\r\n') AS t
  FROM objs o, json_each(o.v) e
  WHERE o.is_obj AND e.key <> 'TimeStamp'
),
per_record AS (
  SELECT rid,
         count(*) FILTER (WHERE raw IS NOT NULL) AS valued,
         count(*) FILTER (WHERE raw IS NOT NULL AND NOT (
             regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             AND try_cast(trunc(try_cast(t AS DECIMAL(38, 18))) AS INTEGER) IS NOT NULL)) AS bad
  FROM fields GROUP BY rid
),
timed AS (
  SELECT o.*, CASE WHEN o.is_obj THEN json_extract_string(o.v, '$.TimeStamp') END AS raw_time,
         coalesce(p.valued, 0) AS valued, coalesce(p.bad, 0) AS bad
  FROM objs o LEFT JOIN per_record p USING (rid)
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
           THEN try_cast(replace(raw_time, 'T', ' ') AS TIMESTAMP)
         WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
           THEN try_cast(try_cast(raw_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS event_time
  FROM timed
)
SELECT topic, "partition", "offset",
  CASE WHEN NOT is_obj THEN 'malformed'
       WHEN raw_time IS NULL OR valued = 0 THEN 'incomplete'
       WHEN event_time IS NULL OR bad > 0 THEN 'inconsistent'
       WHEN event_time < (arrival AT TIME ZONE 'UTC') - INTERVAL 10 MINUTE THEN 'late'
       ELSE 'valid' END AS status
FROM parsed
