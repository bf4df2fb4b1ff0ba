-- Sensor records classed malformed, incomplete or inconsistent, with the raw text (DuckDB).
SELECT topic, "partition", "offset", status AS reason, raw_value
FROM ({{sensor_record_triage_with_value}})
WHERE status IN ('malformed', 'incomplete', 'inconsistent')
