-- A full rebuild of the features after all deliveries.
WITH events AS (SELECT * FROM ({{merged_events}}) WHERE ts IS NOT NULL),
snapshots AS (SELECT max(ts) AS snapshot_ts FROM events)
SELECT user_id, snapshot_ts, new_events, {{feature_columns}}
FROM ({{features_at_snapshots}})
JOIN (SELECT user_id, count(*) FILTER (source = 'inbox') AS new_events FROM events GROUP BY user_id)
    USING (user_id)
