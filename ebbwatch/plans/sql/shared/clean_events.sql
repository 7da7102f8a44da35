-- The first copy of each event of the two logs.
WITH raw AS ({{raw_rows}})
SELECT * FROM ({{normalized_rows}})
QUALIFY row_number() OVER (
    PARTITION BY user_id, ts, session_id, page, level, gender, last_auth, status, song, artist,
        length, item_in_session, user_agent, experiment
    ORDER BY source = 'full', line_no) = 1
