-- Sensor records per triage class (DuckDB).
SELECT status, count(*) AS records FROM ({{sensor_record_triage}}) GROUP BY status
