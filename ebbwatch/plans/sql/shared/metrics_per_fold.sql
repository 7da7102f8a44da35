-- The metrics of every fold of every run, at the run's threshold.
WITH scored AS (
    SELECT struct_pack(run_id, fold) AS grp, churn_prob AS score, threshold, churn
    FROM holdout_scores JOIN training_runs USING (run_id) WHERE churn_prob IS NOT NULL)
SELECT grp.run_id, grp.fold, * EXCLUDE (grp) FROM ({{confusion}}) JOIN ({{auc}}) USING (grp)
