-- The distribution of every feature in each class.
SELECT feature, churn, count(*) AS users, count(DISTINCT value) AS distinct_values,
    avg((value = 0)::INT) AS zero_share, avg(value) AS mean, stddev_pop(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({{stacked_values}}) WHERE batch_id = 0 GROUP BY feature, churn
