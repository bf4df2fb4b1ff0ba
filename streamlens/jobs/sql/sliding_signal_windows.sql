-- Min, max and count of readings over 30 s windows every 10 s (DuckDB).
WITH joined AS (
  SELECT r.*, c.signalName, c.plant, c.line
  FROM ({{sensor_readings}}) r JOIN signal_catalog c ON r.signal_key = c.signalKey
  WHERE r.event_time IS NOT NULL
),
spread AS (
  SELECT j.*, time_bucket(INTERVAL 10 SECOND, event_time, TIMESTAMP '1970-01-01') - k * INTERVAL 10 SECOND AS window_start
  FROM joined j, range(3) t(k)
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, signalName, plant, line,
       min(reading) AS min_value, max(reading) AS max_value, count(reading) AS readings
FROM spread GROUP BY ALL
