-- How often each field is sent, omitted, null or no number.
WITH objects AS MATERIALIZED ({{request_objects}}),
features AS (
    SELECT feature AS field FROM model_inputs WHERE run_id = (SELECT max(run_id) FROM model_inputs))
SELECT field, field IN (SELECT field FROM features) AS is_feature, count(id) AS n_sent,
    (SELECT count(*) FROM objects) - count(id) AS n_absent,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind <> 'NULL' AND number IS NULL) AS n_non_numeric
FROM (SELECT * FROM ({{object_fields}}) FULL JOIN features USING (field))
GROUP BY field
