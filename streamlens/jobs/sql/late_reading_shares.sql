-- Share of timed readings per signal arriving later than each candidate delay (DuckDB).
WITH r AS (
  SELECT signal_key, epoch(arrival_time) - epoch(event_time) AS lag
  FROM ({{sensor_readings}}) WHERE event_time IS NOT NULL
),
d(delay, delay_seconds) AS (VALUES ('10 seconds', 10), ('1 minute', 60), ('10 minutes', 600), ('1 hour', 3600))
SELECT r.signal_key, d.delay, d.delay_seconds, count(*) AS readings,
       count(*) FILTER (WHERE r.lag > d.delay_seconds) AS later_than_delay,
       count(*) FILTER (WHERE r.lag > d.delay_seconds) / count(*) AS share
FROM r, d GROUP BY ALL
