-- Churners per tenth of each run's users, riskiest first.
WITH placed AS (
    SELECT *, avg(churn) OVER run AS run_rate, sum(churn) OVER run AS run_churners,
        1 + 10 * (row_number() OVER (PARTITION BY run_id ORDER BY churn_prob DESC, user_id) - 1)
            // count(*) OVER run AS decile
    FROM holdout_scores WHERE churn_prob IS NOT NULL WINDOW run AS (PARTITION BY run_id))
SELECT run_id, decile::INT AS decile, count(*) AS users, sum(churn)::BIGINT AS churners,
    min(churn_prob) AS min_prob, avg(churn) / nullif(max(run_rate), 0) AS lift,
    sum(sum(churn)) OVER (PARTITION BY run_id ORDER BY decile) / nullif(max(run_churners), 0)
        AS captured
FROM placed GROUP BY run_id, decile
