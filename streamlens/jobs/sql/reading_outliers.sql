-- Readings more than three population standard deviations from the signal mean (DuckDB).
WITH r AS (SELECT * FROM ({{sensor_readings}}) WHERE reading IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT signal_key, avg(reading) AS mu, stddev_pop(reading) AS sd FROM r GROUP BY signal_key)
SELECT topic, "partition", "offset", signal_key, reading, (reading - mu) / sd AS zscore
FROM r JOIN m USING (signal_key)
WHERE sd > 0 AND abs(reading - mu) > 3 * sd
