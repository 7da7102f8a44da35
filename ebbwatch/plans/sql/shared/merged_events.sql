-- The clean events, and the first copy of each delivered event that is not among them.
WITH raw AS (
    SELECT 'inbox' AS source, line_id AS line_no, delivered_at, lines.* EXCLUDE (line_id, parsed)
    FROM ({{parsed_lines}}) AS lines JOIN inbox_lines USING (line_id))
SELECT * EXCLUDE (delivered_at)
FROM (SELECT * FROM ({{clean_events}}) UNION ALL BY NAME SELECT * FROM ({{normalized_rows}}))
QUALIFY row_number() OVER (
    PARTITION BY user_id, ts, session_id, page, level, gender, last_auth, status, song, artist,
        length, item_in_session, user_agent, experiment
    ORDER BY delivered_at NULLS FIRST, line_no) = 1
