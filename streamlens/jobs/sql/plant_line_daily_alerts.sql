-- Windows and alerting windows per plant, line and UTC day (DuckDB).
SELECT plant, line, CAST(window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE is_alert) AS alert_windows
FROM ({{sensor_alert_windows}}) GROUP BY ALL
