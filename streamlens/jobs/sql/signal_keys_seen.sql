-- Every signal key in decodable payloads, the records holding it and whether
-- the catalogue knows it (DuckDB). A key written twice in one payload counts
-- that record once.
WITH objs AS (
  SELECT row_number() OVER () AS rid, decode(value) AS v FROM sensor_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
),
keys AS (SELECT DISTINCT o.rid, e.key AS signal_key FROM objs o, json_each(o.v) e WHERE e.key <> 'TimeStamp')
SELECT signal_key, count(*) AS records,
       signal_key IN (SELECT signalKey FROM signal_catalog) AS in_catalog
FROM keys GROUP BY signal_key
