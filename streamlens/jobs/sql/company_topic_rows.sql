-- Typed rows of the company topic (DuckDB).
SELECT "partition", "offset", company, employees, date, ts FROM ({{company_rows}}) WHERE topic = 'company'
