-- Number of key-value rows (DuckDB).
SELECT count(*) AS rows FROM keyed_values
