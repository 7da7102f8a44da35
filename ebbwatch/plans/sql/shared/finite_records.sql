-- The stacked records whose features are all finite, numbered for scoring.
SELECT row_number() OVER () AS id, batch_id, is_paid, churn, {{feature_list}} AS inputs
FROM ({{stacked_batches}}) WHERE {{all_finite}}
