-- Each user's greatest record of their highest batch.
WITH keyed AS (SELECT * REPLACE ({{stripped_user_id}} AS user_id) FROM ({{stacked_batches}}))
SELECT user_id, batch_id, min(batch_id) OVER (PARTITION BY user_id) AS first_batch_id,
    {{feature_columns}}, churn
FROM keyed WHERE user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY batch_id DESC,
        [struct_pack(present := x IS NOT NULL, x) FOR x IN {{feature_list}}] DESC,
        churn DESC NULLS LAST) = 1
