-- Follower lines as typed rows (DuckDB).
SELECT file_name, event, company, followers, "timestamp", ts FROM ({{follower_rows}})
