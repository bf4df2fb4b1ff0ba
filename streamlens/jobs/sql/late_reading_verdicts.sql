-- Alert windows whose verdict changes with readings that arrive over 10 seconds after their end (DuckDB).
WITH r AS (
  SELECT time_bucket(INTERVAL 10 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
         signalName, plant, line, reading, arrival_time
  FROM ({{sensor_readings}}) r JOIN signal_catalog c ON r.signal_key = c.signalKey WHERE event_time IS NOT NULL
),
w AS (
  SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, signalName, plant, line,
         min(reading) FILTER (WHERE arrival_time <= window_start + INTERVAL 20 SECOND) AS on_time_min,
         min(reading) AS final_min
  FROM r GROUP BY ALL
)
SELECT *, CASE WHEN coalesce(final_min > 130, false) THEN 'missed' ELSE 'false_alarm' END AS outcome
FROM w WHERE coalesce(final_min > 130, false) <> coalesce(on_time_min > 130, false)
