-- The labelled features at the 0.8 quantile of event time.
WITH events AS ({{timed_events}}), snapshots AS (SELECT * FROM ({{quantiles}}) WHERE pct = 80)
SELECT f.*, (last_ts <= snapshot_ts)::INT AS churn
FROM (SELECT * EXCLUDE (snapshot_ts) FROM ({{features_at_snapshots}})) AS f
JOIN (SELECT user_id, max(ts) AS last_ts FROM events GROUP BY user_id) USING (user_id), snapshots
