-- Follower and hire rows paired on company, no time bound (DuckDB).
SELECT f.company, f.followers, f.ts AS follow_ts, h.employee_name, h.ts AS hire_ts
FROM ({{follower_rows}}) f JOIN ({{hire_lines_typed}}) h ON f.company = h.company
