-- The decision on each batch and on the next one, which has not come.
SELECT batch_id, max(n_new) AS n_rows, count(p)::INT AS tested_features,
    count(*) FILTER (p < 0.05)::INT AS drifted_features,
    coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (p < 0.05), '') AS drifted_names,
    if(drifted_features >= 3, 'retrain', 'no_retrain') AS decision
FROM ({{drift_tests}}) GROUP BY batch_id
UNION ALL
SELECT coalesce(max(batch_id), 0) + 1, 0, 0, 0, '', 'no_data' FROM fresh_features
