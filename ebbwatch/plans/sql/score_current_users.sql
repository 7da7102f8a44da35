-- The live model's score for every user as of the latest event.
WITH events AS ({{timed_events}})
SELECT user_id, snapshot_ts, churn_prob, (churn_prob > 0.5)::INT AS churn_pred,
    churn_prob > 0.3 AS flagged
FROM ({{scored_users}})
