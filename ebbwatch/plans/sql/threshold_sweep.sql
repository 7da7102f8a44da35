-- The outcome of each run at every threshold from 0% to 100%.
WITH scored AS (
    SELECT struct_pack(run_id, pct := pct::INT) AS grp, churn_prob AS score, pct / 100 AS threshold,
        churn
    FROM holdout_scores, range(101) AS steps(pct) WHERE churn_prob IS NOT NULL)
SELECT grp.run_id, grp.pct AS threshold_pct, * EXCLUDE (grp, accuracy),
    row_number() OVER (PARTITION BY grp.run_id ORDER BY f1_score DESC, grp.pct) = 1 AS best
FROM ({{confusion}})
