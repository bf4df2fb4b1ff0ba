-- Records of three named topics with their topic (DuckDB).
SELECT topic, CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM company_messages WHERE topic IN ('topic_x1', 'topic_x2', 'topic_x3')
