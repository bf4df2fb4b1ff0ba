-- JSON fields of company records, follower lines and hire lines by type (DuckDB).
WITH r AS (
  SELECT 'company_messages' AS source, topic, "timestamp" AT TIME ZONE 'UTC' AS seen,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v FROM company_messages
  UNION ALL SELECT 'follower_lines', NULL, arrival_ts::TIMESTAMPTZ AT TIME ZONE 'UTC', value FROM follower_lines
  UNION ALL SELECT 'hire_lines', NULL, arrival_ts::TIMESTAMPTZ AT TIME ZONE 'UTC', value FROM hire_lines
),
o AS (
  SELECT * FROM r WHERE CASE WHEN coalesce(json_valid(v), false) THEN json_type(v::JSON) = 'OBJECT' ELSE false END
),
n AS (SELECT source, topic, count(*) AS payloads FROM o GROUP BY ALL),
f AS (
  SELECT o.source, o.topic, o.seen, e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                     WHEN 'DOUBLE' THEN 'decimal' ELSE lower(e.type) END AS json_type
  FROM o, json_each(o.v) e
)
SELECT f.source, f.topic, field, json_type, count(*) AS records, any_value(payloads) AS payloads,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM f JOIN n ON f.source = n.source AND f.topic IS NOT DISTINCT FROM n.topic
GROUP BY f.source, f.topic, field, json_type
