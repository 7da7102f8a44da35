-- Distinct users of the last 1, 7 and 30 calendar days.
WITH visits AS (
    SELECT user_id, epoch_ms(ts)::DATE AS day, count(*) AS n,
        min(day) OVER (PARTITION BY user_id) AS first_day
    FROM ({{timed_events}}) GROUP BY user_id, day)
SELECT event_date, sum(n) FILTER (day = event_date)::BIGINT AS n_events,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
