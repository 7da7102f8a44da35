-- The clean events of the full log alone that have a time.
WITH raw AS (SELECT * EXCLUDE (line_no) FROM listen_log WHERE ts IS NOT NULL)
SELECT DISTINCT * FROM ({{normalized_rows}})
