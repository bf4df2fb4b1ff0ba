-- Hire lines as typed rows (DuckDB); a bare date is midnight UTC.
WITH o AS (
  SELECT file_name, value AS v,
         CASE WHEN coalesce(json_valid(value), false) THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS ok
  FROM hire_lines
),
f AS (
  SELECT file_name,
         CASE WHEN ok THEN json_extract_string(v, '$.event') END AS event,
         CASE WHEN ok THEN json_extract_string(v, '$.company') END AS company,
         CASE WHEN ok THEN json_extract_string(v, '$.employee_name') END AS employee_name,
         CASE WHEN ok THEN json_extract_string(v, '$.df2_timestamp') END AS df2_timestamp
  FROM o
)
SELECT *,
       CASE WHEN regexp_full_match(df2_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(df2_timestamp AS TIMESTAMP)
            WHEN regexp_full_match(df2_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(df2_timestamp || ' 00:00:00' AS TIMESTAMP)
       END AS ts
FROM f
