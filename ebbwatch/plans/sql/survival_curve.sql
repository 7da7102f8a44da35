-- The Kaplan-Meier estimate for free and paying users.
WITH events AS ({{timed_events}}),
people AS (
    SELECT churn, max((level = 'paid')::INT) AS is_paid,
        (if(churn = 1, max(ts), snapshot_ts) - min(ts)) // 86400000 AS duration_days
    FROM ({{history}}) GROUP BY user_id, churn, snapshot_ts),
steps AS (
    SELECT is_paid, duration_days,
        sum(count(*)) OVER (PARTITION BY is_paid ORDER BY duration_days DESC)::BIGINT AS at_risk,
        sum(churn)::BIGINT AS churned, sum(1 - churn)::BIGINT AS censored
    FROM people GROUP BY is_paid, duration_days)
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY is_paid ORDER BY duration_days) AS survival
FROM steps
