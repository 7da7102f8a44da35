-- The probability of each of records(id, inputs) under each of models(run_id).
SELECT id, run_id, avg(value ORDER BY tree_no) AS churn_prob
FROM ({{tree_paths}}) WHERE is_leaf GROUP BY id, run_id
