-- DeLong's test between each scored run and the one before it, from every pair of shared users.
WITH scored AS (SELECT * FROM holdout_scores WHERE churn_prob IS NOT NULL),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM scored GROUP BY 1),
shared AS (
    SELECT runs.*, user_id, churn, a.churn_prob AS old_prob, b.churn_prob AS new_prob
    FROM scored AS a JOIN scored AS b USING (user_id, churn)
    JOIN runs ON a.run_id = previous_run_id AND b.run_id = runs.run_id),
placements AS (
    SELECT run_id, me.previous_run_id, me.churn,
        avg((1 + sign(me.old_prob - other.old_prob) * (me.churn - other.churn)) / 2) AS earlier,
        avg((1 + sign(me.new_prob - other.new_prob) * (me.churn - other.churn)) / 2) AS later
    FROM shared AS me
    LEFT JOIN (SELECT * RENAME (run_id AS same_run) FROM shared) AS other
        ON same_run = run_id AND me.churn <> other.churn
    GROUP BY run_id, me.previous_run_id, me.churn, me.user_id)
SELECT run_id, previous_run_id, count(*) AS users, avg(earlier) AS old_auc, avg(later) AS new_auc,
    sqrt(var_samp(later - earlier) FILTER (churn = 1) / sum(churn)
        + var_samp(later - earlier) FILTER (churn = 0) / sum(1 - churn)) AS std_error,
    coalesce(abs(new_auc - old_auc) > 1.959964 * std_error, false) AS significant
FROM placements GROUP BY run_id, previous_run_id
