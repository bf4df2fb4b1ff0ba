-- Current registry row per tail number: latest file, then greatest row (DuckDB).
SELECT tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year, file_name
FROM aircraft_rows WHERE tailnum <> 'tailnum'
QUALIFY row_number() OVER (PARTITION BY tailnum ORDER BY file_name DESC NULLS LAST, type DESC NULLS LAST,
  manufacturer DESC NULLS LAST, issue_date DESC NULLS LAST, model DESC NULLS LAST, status DESC NULLS LAST,
  aircraft_type DESC NULLS LAST, engine_type DESC NULLS LAST, year DESC NULLS LAST) = 1
