-- Payloads of topics whose whole name matches topic_x.* (DuckDB).
SELECT value FROM ({{pattern_topic_payloads}})
