-- The features of each user of events at the latest time, with the live model's probability.
WITH models AS ({{live_run}}),
snapshots AS (SELECT max(ts) AS snapshot_ts FROM events),
users AS MATERIALIZED ({{features_at_snapshots}}),
records AS (SELECT user_id AS id, {{feature_list}} AS inputs FROM users)
SELECT users.*, churn_prob FROM users JOIN ({{probabilities}}) ON id = user_id
