-- Hourly reading statistics per signal key (DuckDB).
SELECT signal_key, date_trunc('hour', event_time) AS hour_start,
       count(reading) AS readings, count(*) FILTER (WHERE reading IS NULL) AS null_readings,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM ({{sensor_readings}}) WHERE event_time IS NOT NULL
GROUP BY ALL
