-- Typed follower rows from landed JSON lines (DuckDB). followers only from
-- JSON integers; ts from zoneless UTC text or ISO-8601 with a zone.
WITH l AS (
  SELECT file_name, value AS v, arrival_ts FROM follower_lines
),
o AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN json_type(v::JSON) = 'OBJECT' ELSE false END AS ok FROM l
),
f AS (
  SELECT file_name, arrival_ts,
         CASE WHEN ok THEN json_extract_string(v, '$.event') END AS event,
         CASE WHEN ok THEN json_extract_string(v, '$.company') END AS company,
         CASE WHEN ok AND json_type(v, '$.followers') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(v, '$.followers') AS INTEGER) END AS followers,
         CASE WHEN ok THEN json_extract_string(v, '$.timestamp') END AS "timestamp"
  FROM o
)
SELECT file_name, event, company, followers, "timestamp",
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast("timestamp" AS TIMESTAMP)
            WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
              THEN try_cast(try_cast("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
       END AS ts,
       arrival_ts
FROM f
