-- Registry rows per landed file and aircraft type (DuckDB).
SELECT file_name, type, count(*) AS count FROM aircraft_rows GROUP BY file_name, type
