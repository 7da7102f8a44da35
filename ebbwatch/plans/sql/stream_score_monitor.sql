-- Requests and served risk per hour.
SELECT epoch_ms(date_trunc('hour', received_at)) AS hour_ts, count(*) AS requests,
    count(*) FILTER (NOT valid) AS n_invalid, count(*) FILTER (n_defaulted > 0) AS n_incomplete,
    count(*) FILTER (churn_prob > 0.3) AS n_flagged,
    count(*) FILTER (churn_prob > 0.5) AS n_predicted, avg(churn_prob) AS mean_prob
FROM ({{scored_requests}}) WHERE received_at IS NOT NULL GROUP BY 1
