-- Distinct (key, value) pairs, NULL equal to NULL (DuckDB).
SELECT DISTINCT key, value FROM keyed_values
