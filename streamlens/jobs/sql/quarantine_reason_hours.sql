-- Quarantined sensor records per reason, topic and UTC arrival hour (DuckDB).
SELECT status AS reason, topic, date_trunc('hour', (arrival AT TIME ZONE 'UTC')) AS hour_start, count(*) AS records
FROM ({{sensor_record_triage_with_value}})
WHERE status IN ('malformed', 'incomplete', 'inconsistent')
GROUP BY ALL
