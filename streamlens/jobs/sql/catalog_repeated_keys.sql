-- Signal keys registered more than once, with their distinct lines (DuckDB).
SELECT signalKey, count(*) AS registrations,
       array_to_string(list_sort(list(DISTINCT coalesce(line, '<null>'))), ',') AS lines
FROM signal_catalog GROUP BY signalKey HAVING count(*) > 1
