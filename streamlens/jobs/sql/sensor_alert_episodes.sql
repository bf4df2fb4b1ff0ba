-- Runs of adjacent alerting windows per signal name, plant and line (DuckDB).
WITH a AS (
  SELECT *, epoch(window_start) / 10
            - row_number() OVER (PARTITION BY signalName, plant, line ORDER BY window_start) AS run
  FROM ({{sensor_alert_windows}}) WHERE is_alert
)
SELECT signalName, plant, line, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS windows, min(min_value) AS min_value
FROM a GROUP BY signalName, plant, line, run
