-- Vote rows passing validation, with normalised party (DuckDB).
SELECT party, votes, ts AS event_time, file_name FROM ({{vote_rows_timed}})
WHERE party IS NOT NULL AND party <> '' AND votes IS NOT NULL AND ts IS NOT NULL
