-- Registry rows per aircraft type as written (DuckDB).
SELECT type, count(*) AS count FROM aircraft_rows GROUP BY type
