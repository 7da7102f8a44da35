-- The baseline as batch 0, and the new batches.
SELECT 0::BIGINT AS batch_id, user_id, {{feature_columns}}, churn FROM baseline_features
UNION ALL
SELECT batch_id, user_id, {{feature_columns}}, churn FROM fresh_features
