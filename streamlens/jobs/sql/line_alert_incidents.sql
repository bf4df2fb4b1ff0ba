-- Runs of alerting windows per plant and line with pauses of up to 60 seconds (DuckDB).
WITH a AS (SELECT * FROM ({{sensor_alert_windows}}) WHERE is_alert),
marked AS (
  SELECT *, coalesce(window_start > max(window_end) OVER (PARTITION BY plant, line ORDER BY window_start
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) + INTERVAL 60 SECOND, true) AS opens
  FROM a
),
placed AS (
  SELECT *, max(CASE WHEN opens THEN window_start END) OVER (PARTITION BY plant, line ORDER BY window_start) AS incident_start
  FROM marked
)
SELECT plant, line, incident_start, max(window_end) AS incident_end,
       count(DISTINCT signalName) + CAST(bool_or(signalName IS NULL) AS INT) AS signals, count(*) AS alert_windows,
       (list(signalName ORDER BY window_start, min_value DESC, signalName NULLS LAST))[1] AS first_signal
FROM placed GROUP BY plant, line, incident_start
