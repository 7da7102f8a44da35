-- Both logs, stacked by column name.
SELECT 'full' AS source, * FROM listen_log
UNION ALL BY NAME
SELECT 'sample' AS source, * FROM listen_sample
