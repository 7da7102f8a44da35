-- The delivered lines that are one JSON object.
SELECT line_id AS id, file_name, line AS doc FROM inbox_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
