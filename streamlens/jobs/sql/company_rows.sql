-- Typed rows of company-topic records (DuckDB); ts from zoneless UTC date text.
WITH r AS (
  SELECT topic, "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM company_messages
),
o AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN json_type(v::JSON) = 'OBJECT' ELSE false END AS ok FROM r
),
f AS (
  SELECT topic, "partition", "offset",
         CASE WHEN ok THEN json_extract_string(v, '$.company') END AS company,
         CASE WHEN ok AND json_type(v, '$.employees') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(v, '$.employees') AS INTEGER) END AS employees,
         CASE WHEN ok THEN json_extract_string(v, '$.date') END AS date
  FROM o
)
SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_cast(date AS TIMESTAMP) END AS ts
FROM f
