-- Every 10-second alert window per signal name, plant and line, none
-- withheld (DuckDB).
WITH readings AS ({{sensor_readings}}),
joined AS (
  SELECT r.*, c.signalName, c.plant, c.line
  FROM readings r JOIN signal_catalog c ON r.signal_key = c.signalKey
  WHERE r.event_time IS NOT NULL
),
win AS (
  SELECT time_bucket(INTERVAL 10 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
         signalName, plant, line, min(reading) AS min_value
  FROM joined GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, signalName, plant, line,
       min_value, coalesce(min_value > 130, false) AS is_alert
FROM win
