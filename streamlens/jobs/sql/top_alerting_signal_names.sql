-- The ten signal names with the most alerting windows (DuckDB).
WITH c AS (
  SELECT signalName, count(*) AS alert_windows FROM ({{sensor_alert_windows}})
  WHERE is_alert AND signalName IS NOT NULL GROUP BY signalName
)
SELECT CAST(row_number() OVER (ORDER BY alert_windows DESC, signalName ASC) AS INTEGER) AS rank,
       signalName, alert_windows
FROM c QUALIFY rank <= 10
