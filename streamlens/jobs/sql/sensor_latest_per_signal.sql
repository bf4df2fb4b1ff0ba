-- Newest reading per signal: greatest event time, then greatest reading (DuckDB).
SELECT signal_key, arg_max(reading, (event_time, reading)) AS reading, max(event_time) AS event_time
FROM ({{sensor_readings}}) WHERE reading IS NOT NULL AND event_time IS NOT NULL
GROUP BY signal_key
