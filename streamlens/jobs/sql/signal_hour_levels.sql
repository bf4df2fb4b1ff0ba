-- Time-weighted mean level of each signal per UTC hour (DuckDB). A reading
-- holds until the next one, 24 hours at most; the last one until its hour ends.
WITH r AS (
  SELECT signal_key, event_time, max(reading) AS reading FROM ({{sensor_readings}})
  WHERE reading IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT *, lead(event_time) OVER (PARTITION BY signal_key ORDER BY event_time) AS next_time FROM r
),
e AS (
  SELECT signal_key, event_time, reading,
         CASE WHEN next_time IS NULL THEN date_trunc('hour', event_time) + INTERVAL 1 HOUR
              ELSE least(next_time, event_time + INTERVAL 24 HOUR) END AS until
  FROM h
),
p AS (
  SELECT *, unnest(generate_series(date_trunc('hour', event_time), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM e
),
s AS (
  SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(event_time, hour_start)) AS us FROM p
)
SELECT signal_key, hour_start, sum(reading::HUGEINT * us)::DOUBLE / sum(us)::DOUBLE AS mean_value,
       sum(us)::DOUBLE / 1e6 AS covered_seconds,
       count(*) FILTER (WHERE event_time >= hour_start) AS readings
FROM s GROUP BY signal_key, hour_start
