-- Signals, readings and alerting windows per catalogued plant and reporting day (DuckDB).
WITH r AS (SELECT signal_key, reading, CAST(event_time AS DATE) AS day FROM ({{sensor_readings}}) WHERE event_time IS NOT NULL),
placed AS (SELECT DISTINCT signalKey, plant FROM signal_catalog),
matched AS (SELECT p.plant, r.* FROM r JOIN placed p ON r.signal_key = p.signalKey),
grid AS (
  SELECT * FROM (SELECT plant, count(*) AS registered FROM placed GROUP BY plant)
  CROSS JOIN (SELECT DISTINCT day FROM matched)
),
seen AS (
  SELECT plant, day, count(DISTINCT signal_key) FILTER (WHERE reading IS NOT NULL) AS reporting,
         count(reading) AS usable, count(*) - count(reading) AS unusable
  FROM matched GROUP BY ALL
),
alerts AS (SELECT plant, CAST(window_start AS DATE) AS day, count(*) AS n FROM ({{sensor_alert_windows}}) WHERE is_alert GROUP BY ALL)
SELECT g.plant, g.day, registered, coalesce(reporting, 0) AS reporting, registered - coalesce(reporting, 0) AS silent,
       coalesce(usable, 0) AS usable, coalesce(unusable, 0) AS unusable, coalesce(a.n, 0) AS alert_windows
FROM grid g
LEFT JOIN seen s ON s.plant IS NOT DISTINCT FROM g.plant AND s.day = g.day
LEFT JOIN alerts a ON a.plant IS NOT DISTINCT FROM g.plant AND a.day = g.day
