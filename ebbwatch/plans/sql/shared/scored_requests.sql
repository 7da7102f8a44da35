-- Each request once, with its validity and the live model's probability.
WITH models AS ({{live_run}}),
records AS MATERIALIZED (
    SELECT id, list(coalesce(value, 0) ORDER BY input_no) AS inputs,
        (count(*) - count(value))::INT AS n_defaulted
    FROM ({{request_values}}) GROUP BY id)
SELECT id AS request_id, received_at, n_defaulted IS NOT NULL AS valid, n_defaulted, churn_prob,
    (churn_prob > 0.5)::INT AS churn_pred,
    CASE WHEN churn_prob < 0.5 THEN 'retained' WHEN churn_prob >= 0.5 THEN 'churned' END AS verdict
FROM (SELECT DISTINCT request_id AS id, received_at FROM score_requests)
LEFT JOIN records USING (id) LEFT JOIN ({{probabilities}}) USING (id)
