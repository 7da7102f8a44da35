-- The share of each weekly cohort that is active in each later week.
WITH visits AS (
    SELECT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ({{timed_events}})),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users
