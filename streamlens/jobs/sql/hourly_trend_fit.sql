-- Least-squares trend of hourly mean readings and next-hour forecast (DuckDB).
WITH h AS (
  SELECT signal_key, (epoch(date_trunc('hour', event_time)) - epoch(TIMESTAMP '2026-03-02 00:00:00')) / 3600.0 AS x,
         avg(reading) AS y
  FROM ({{sensor_readings}}) WHERE reading IS NOT NULL AND event_time IS NOT NULL
  GROUP BY signal_key, date_trunc('hour', event_time)
)
SELECT signal_key, count(*) AS hours, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast
FROM h GROUP BY signal_key HAVING count(*) >= 24
