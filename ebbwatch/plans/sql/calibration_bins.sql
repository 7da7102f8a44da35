-- Predicted against observed churn in ten bins.
SELECT run_id, least(floor(10 * churn_prob), 9)::INT AS bin, count(*) AS users,
    sum(churn)::BIGINT AS churners, avg(churn_prob) AS mean_prob, churners / users AS churn_rate,
    avg(pow(churn_prob - churn, 2)) AS brier
FROM holdout_scores WHERE churn_prob IS NOT NULL GROUP BY 1, 2
