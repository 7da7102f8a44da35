-- The distinct clean events of the delivered lines.
WITH raw AS (SELECT * EXCLUDE (line_id, parsed) FROM ({{parsed_lines}}))
SELECT DISTINCT * FROM ({{normalized_rows}})
