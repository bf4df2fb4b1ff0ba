-- Vote rows with their UTC time and normalised party (DuckDB).
SELECT political_party, votes, "timestamp", file_name,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts,
       upper(regexp_replace(nfc_normalize(political_party), '^\s+|\s+$', '', 'g')) AS party
FROM vote_rows
