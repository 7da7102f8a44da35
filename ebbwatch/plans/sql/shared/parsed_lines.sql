-- Every delivered line as a typed event.
WITH objects AS MATERIALIZED ({{line_objects}}),
fields AS (
    SELECT *,
        CASE WHEN kind = 'VARCHAR' THEN text END AS string,
        CASE WHEN number = floor(number) THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d') THEN epoch_ms(try_cast(
            text || if(regexp_matches(text, '(Z|:\d\d(\.\d+)?[+-]\d\d(:?\d\d)?)$'), '', 'Z')
            AS TIMESTAMPTZ)) END AS instant
    FROM ({{object_fields}}))
SELECT line_id, line_id IN (SELECT id FROM objects) AS parsed,
    max(text) FILTER (field = 'userId' AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS user_id,
    max(coalesce(whole, instant)) FILTER (field = 'ts') AS ts,
    max(whole) FILTER (field = 'sessionId') AS session_id,
    max(string) FILTER (field = 'page') AS page,
    max(string) FILTER (field = 'level') AS level,
    max(string) FILTER (field = 'gender') AS gender,
    max(string) FILTER (field = 'last_auth') AS last_auth,
    max(try_cast(whole AS INT)) FILTER (field = 'status') AS status,
    max(string) FILTER (field = 'song') AS song,
    max(string) FILTER (field = 'artist') AS artist,
    max(number) FILTER (field = 'length') AS length,
    max(try_cast(whole AS INT)) FILTER (field = 'itemInSession') AS item_in_session,
    max(string) FILTER (field = 'userAgent') AS user_agent
FROM inbox_lines LEFT JOIN fields ON id = line_id
GROUP BY line_id
