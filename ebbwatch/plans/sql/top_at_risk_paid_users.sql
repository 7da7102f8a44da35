-- The hundred riskiest users who were last seen paying within 30 days.
WITH events AS ({{timed_events}}),
latest AS (SELECT * FROM events QUALIFY ts = max(ts) OVER (PARTITION BY user_id))
SELECT user_id, row_number() OVER (ORDER BY round(churn_prob, 9) DESC, user_id)::INT AS place,
    churn_prob, days_since_last_activity, events_last_30d
FROM ({{scored_users}})
JOIN (SELECT DISTINCT user_id, ts FROM latest WHERE level = 'paid') USING (user_id)
WHERE snapshot_ts - ts <= 2592000000
QUALIFY place <= 100
