-- One point per run and distinct score.
SELECT run_id, churn_prob AS score,
    sum(sum(churn)) OVER above::BIGINT AS tp, sum(sum(1 - churn)) OVER above::BIGINT AS fp,
    tp / nullif(sum(sum(churn)) OVER run, 0) AS recall,
    fp / nullif(sum(sum(1 - churn)) OVER run, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM holdout_scores WHERE churn_prob IS NOT NULL GROUP BY run_id, churn_prob
WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY churn_prob DESC)
