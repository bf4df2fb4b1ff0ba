-- Cumulative vote totals per party after each file in name order (DuckDB).
WITH files AS (SELECT DISTINCT file_name FROM vote_rows),
first_file AS (SELECT political_party, min(file_name) AS first FROM vote_rows GROUP BY political_party),
grid AS (
  SELECT f.file_name, p.political_party FROM files f JOIN first_file p ON f.file_name >= p.first
)
SELECT g.file_name, g.political_party,
       (SELECT CAST(sum(v.votes) AS BIGINT) FROM vote_rows v
        WHERE v.political_party IS NOT DISTINCT FROM g.political_party AND v.file_name <= g.file_name) AS total_votes
FROM grid g
