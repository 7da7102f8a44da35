-- One row per valid request and feature; the value is null where the request omits it.
WITH objects AS MATERIALIZED ({{request_objects}}), fields AS ({{object_fields}})
SELECT objects.id, received_at, feature, input_no, number AS value
FROM (SELECT * FROM objects, ({{feature_names}})) AS objects
LEFT JOIN fields ON fields.id = objects.id AND field = feature
QUALIFY count(field) OVER (PARTITION BY objects.id) = count(number) OVER (PARTITION BY objects.id)
