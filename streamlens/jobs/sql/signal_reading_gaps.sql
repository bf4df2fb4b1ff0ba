-- Silences longer than 10 minutes between usable readings of a signal (DuckDB).
WITH t AS (
  SELECT DISTINCT signal_key, event_time FROM ({{sensor_readings}})
  WHERE reading IS NOT NULL AND event_time IS NOT NULL
),
g AS (
  SELECT signal_key, lag(event_time) OVER (PARTITION BY signal_key ORDER BY event_time) AS gap_start,
         event_time AS gap_end FROM t
)
SELECT signal_key, gap_start, gap_end, epoch(gap_end) - epoch(gap_start) AS gap_seconds
FROM g WHERE epoch(gap_end) - epoch(gap_start) > 600
