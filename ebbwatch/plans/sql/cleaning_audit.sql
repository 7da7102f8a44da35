-- What became of the raw rows of each log, and of both together.
WITH raw AS (SELECT *, coalesce({{stripped_user_id}}, '') = '' AS keyless FROM ({{raw_rows}})),
events AS ({{clean_events}}),
names AS (
    SELECT 'sample' AS source, column_name FROM (DESCRIBE listen_sample)
    UNION ALL
    SELECT 'full', column_name FROM (DESCRIBE listen_log)),
counts AS (
    SELECT part,
        (SELECT count(DISTINCT column_name) - 1 FROM names WHERE part IN (source, 'all'))::INT
            AS n_columns,
        (SELECT count(*) FROM raw WHERE part IN (source, 'all')) AS rows_read,
        (SELECT count(*) FROM raw WHERE part IN (source, 'all') AND keyless) AS keyless_rows,
        (SELECT count(*) FROM raw WHERE part IN (source, 'all') AND NOT keyless
            AND (level IS NULL OR gender IS NULL OR page IS NULL)) AS filled_rows,
        (SELECT count(*) FROM events WHERE part IN (source, 'all')) AS clean_rows,
        (SELECT count(DISTINCT user_id) FROM events WHERE part IN (source, 'all')) AS users
    FROM (VALUES ('sample'), ('full'), ('all')) AS parts(part))
SELECT part AS source, n_columns, rows_read, keyless_rows, filled_rows,
    rows_read - keyless_rows - clean_rows AS surplus_rows, clean_rows, users
FROM counts
