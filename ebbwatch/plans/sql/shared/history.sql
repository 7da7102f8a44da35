-- The events up to the 0.8 quantile, each with that snapshot and its user's label.
SELECT *, (max(ts) OVER (PARTITION BY user_id) <= snapshot_ts)::INT AS churn
FROM events, (SELECT snapshot_ts FROM ({{quantiles}}) WHERE pct = 80)
QUALIFY ts <= snapshot_ts
