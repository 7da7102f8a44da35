-- Each run's settings, with the mean and spread of its metrics over the folds.
SELECT run_id, model_type, n_estimators, max_depth, min_samples_leaf, cv_folds, threshold,
    count(fold)::INT AS scored_folds,
    avg(m.accuracy) AS accuracy, stddev_pop(m.accuracy) AS accuracy_std,
    avg(m.roc_auc) AS roc_auc, stddev_pop(m.roc_auc) AS roc_auc_std,
    avg(m.f1_score) AS f1_score, stddev_pop(m.f1_score) AS f1_score_std,
    avg(m."precision") AS "precision", stddev_pop(m."precision") AS precision_std,
    avg(m.recall) AS recall, stddev_pop(m.recall) AS recall_std
FROM training_runs LEFT JOIN ({{metrics_per_fold}}) AS m USING (run_id)
GROUP BY ALL
