-- The silences of more than a week in the full log.
SELECT user_id, ts AS last_seen_ts, ts + 604800000 AS alert_ts,
    lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS returned_ts
FROM (SELECT DISTINCT user_id, ts FROM ({{streamed_events}}))
QUALIFY coalesce(returned_ts, max(ts) OVER ()) > alert_ts
