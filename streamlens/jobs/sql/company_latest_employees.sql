-- Latest employee count per company by event time, ties by count (DuckDB).
SELECT company, arg_max(employees, (ts, employees)) AS employees, max(ts) AS ts
FROM ({{company_rows}})
WHERE topic = 'company' AND company IS NOT NULL AND employees IS NOT NULL AND ts IS NOT NULL
GROUP BY company
