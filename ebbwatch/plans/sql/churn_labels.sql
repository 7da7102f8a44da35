-- Each user's label, with the events on either side of the snapshot.
WITH events AS ({{timed_events}})
SELECT user_id, snapshot_ts,
    max(ts) FILTER (ts <= snapshot_ts) AS last_seen_ts,
    count(*) FILTER (ts > snapshot_ts) AS outcome_events,
    min(ts) FILTER (ts > snapshot_ts) AS returned_ts,
    (outcome_events = 0)::INT AS churn
FROM events, ({{quantiles}}) WHERE pct = 80
GROUP BY user_id, snapshot_ts HAVING min(ts) <= snapshot_ts
