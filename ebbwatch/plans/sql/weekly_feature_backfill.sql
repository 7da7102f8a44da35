-- The labelled features at the end of every week that holds an event.
WITH events AS ({{timed_events}}),
snapshots AS (
    SELECT DISTINCT epoch_ms(date_trunc('week', epoch_ms(ts))) + 604799999 AS snapshot_ts
    FROM events)
SELECT f.*,
    CASE WHEN snapshot_ts < (SELECT max(snapshot_ts) FROM snapshots)
         THEN (last_ts <= snapshot_ts)::INT END AS churn
FROM ({{features_at_snapshots}}) AS f
JOIN (SELECT user_id, max(ts) AS last_ts FROM events GROUP BY user_id) USING (user_id)
