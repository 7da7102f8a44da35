-- The top-level fields of the delivered lines by JSON type.
WITH objects AS MATERIALIZED ({{line_objects}})
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    field IN ('userId', 'ts', 'sessionId', 'page', 'level', 'gender', 'last_auth', 'status',
        'song', 'artist', 'length', 'itemInSession', 'userAgent') AS known,
    count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    count(*) / (SELECT count(*) FROM objects) AS share
FROM ({{object_fields}}) JOIN objects USING (id)
GROUP BY 1, 2
