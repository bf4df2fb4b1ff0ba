-- Least threshold that at most 1 % of a signal's windows exceed (DuckDB).
WITH g AS (
  SELECT signalName, plant, line, list(min_value ORDER BY min_value DESC) AS v
  FROM ({{sensor_alert_windows}}) WHERE min_value IS NOT NULL GROUP BY ALL
)
SELECT signalName, plant, line, len(v) AS windows, len(list_filter(v, lambda x: x > 130)) AS current_alerts,
       v[len(v) // 100 + 1] AS proposed_threshold, len(list_filter(v, lambda x: x > v[len(v) // 100 + 1])) AS proposed_alerts
FROM g
