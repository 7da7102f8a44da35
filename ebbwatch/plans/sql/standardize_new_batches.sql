-- The new records under the live model's scaling.
WITH scaling AS (
    SELECT map(list(feature), list(mean)) AS means, map(list(feature), list(scale)) AS scales
    FROM model_inputs WHERE run_id = (SELECT max(run_id) FROM model_inputs)),
records AS (SELECT batch_id AS "Batch", user_id AS "User", {{feature_columns}} FROM fresh_features)
SELECT "Batch" AS batch_id, "User" AS user_id,
    CASE WHEN isfinite(COLUMNS('_')::DOUBLE)
         THEN (COLUMNS('_') - means[alias(COLUMNS('_'))]) / scales[alias(COLUMNS('_'))] END
FROM records, scaling
