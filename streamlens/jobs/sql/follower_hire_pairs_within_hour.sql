-- Follower rows within one hour after a hire of the same company (DuckDB).
SELECT f.company, f.followers, f.ts AS follow_ts, h.employee_name, h.ts AS hire_ts
FROM ({{follower_rows}}) f JOIN ({{hire_lines_typed}}) h ON f.company = h.company
WHERE f.ts BETWEEN h.ts AND h.ts + INTERVAL 1 HOUR
