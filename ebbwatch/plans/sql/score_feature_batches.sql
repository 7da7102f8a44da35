-- The live model's score for each new record; features absent from a batch count as 0.
WITH models AS ({{live_run}}),
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, batch_id, user_id, {{feature_list}} AS raw
    FROM fresh_features),
cells AS (
    SELECT *, count(raw[input_no + 1]) OVER (PARTITION BY batch_id, input_no) = 0 AS absent
    FROM numbered, ({{feature_names}})),
aligned AS (
    SELECT id, batch_id, user_id, count(*) FILTER (absent)::INT AS n_defaulted,
        list(if(absent, 0, raw[input_no + 1]) ORDER BY input_no) AS inputs
    FROM cells GROUP BY id, batch_id, user_id),
records AS MATERIALIZED (
    SELECT id, inputs FROM aligned WHERE len([x FOR x IN inputs IF isfinite(x)]) = 23)
SELECT batch_id, user_id, n_defaulted, churn_prob, (churn_prob > 0.5)::INT AS churn_pred
FROM aligned LEFT JOIN ({{probabilities}}) USING (id)
