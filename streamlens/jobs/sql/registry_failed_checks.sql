-- Registry rows failing a basic check, first failed rule (DuckDB).
WITH c AS (
  SELECT tailnum, file_name,
    CASE WHEN tailnum = 'tailnum' THEN 'header'
         WHEN type IS NULL OR regexp_full_match(type, '\s*') THEN 'no_type'
         WHEN NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) THEN 'bad_year'
         WHEN NOT coalesce((regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            AND try_strptime(issue_date, '%m/%d/%Y') IS NOT NULL)
                        OR (regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND try_strptime(issue_date, '%Y-%m-%d') IS NOT NULL), false) THEN 'bad_issue_date'
    END AS reason
  FROM aircraft_rows
)
SELECT * FROM c WHERE reason IS NOT NULL
