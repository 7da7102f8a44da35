-- Each user's cumulative features over the full log.
WITH events AS ({{streamed_events}}), snapshots AS (SELECT max(ts) AS snapshot_ts FROM events)
SELECT * EXCLUDE (
    snapshot_ts, days_since_last_activity, events_last_7d, events_last_30d, songs_last_30d)
FROM (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM events GROUP BY user_id)
JOIN ({{features_at_snapshots}}) USING (user_id)
