-- Party with the most votes per UTC day, names normalised (DuckDB).
WITH t AS (
  SELECT CAST(ts AS DATE) AS day, party, sum(votes) AS total_votes
  FROM ({{vote_rows_timed}})
  WHERE ts IS NOT NULL AND votes IS NOT NULL AND party IS NOT NULL AND party <> ''
  GROUP BY ALL
)
SELECT day, party, CAST(total_votes AS BIGINT) AS total_votes FROM t
QUALIFY row_number() OVER (PARTITION BY day ORDER BY total_votes DESC, party ASC) = 1
