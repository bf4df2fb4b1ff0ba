-- Payload text of the company topic (DuckDB).
SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM company_messages WHERE topic = 'company'
