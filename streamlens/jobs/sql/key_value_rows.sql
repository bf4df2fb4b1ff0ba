-- Every key-value row with its four columns (DuckDB).
SELECT key, value, arrived_at AT TIME ZONE 'UTC' AS arrived_at, file_name FROM keyed_values
