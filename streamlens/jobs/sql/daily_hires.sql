-- Hires and distinct hired names per company and UTC day (DuckDB).
SELECT company, CAST(ts AS DATE) AS day, count(*) AS hires, count(DISTINCT employee_name) AS distinct_employees
FROM ({{hire_lines_typed}}) WHERE company IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
