-- Records of topics whose whole name matches topic_x.* (DuckDB).
SELECT topic, CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM company_messages WHERE regexp_full_match(topic, 'topic_x.*')
