-- Records, distinct (key, value) payloads and surplus per sensor topic (DuckDB).
SELECT topic, count(*) AS records, count(DISTINCT (key, value)) AS distinct_payloads,
       count(*) - count(DISTINCT (key, value)) AS duplicates
FROM sensor_messages GROUP BY topic
