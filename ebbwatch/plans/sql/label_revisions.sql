-- The churners for whom a delivered line holds an event after the snapshot.
WITH events AS ({{timed_events}}),
churners AS (
    SELECT user_id, snapshot_ts, max(ts) AS last_seen_ts FROM ({{history}})
    WHERE churn = 1 GROUP BY ALL),
delivered AS (
    SELECT {{stripped_user_id}} AS user_id, ts, delivered_at
    FROM ({{parsed_lines}}) JOIN inbox_lines USING (line_id))
SELECT user_id, last_seen_ts, min(ts) AS returned_ts, min(delivered_at) AS revised_at,
    if(min(ts) <= (SELECT max(ts) FROM events), 'late_event', 'came_back') AS cause
FROM churners JOIN delivered USING (user_id)
WHERE ts > snapshot_ts GROUP BY user_id, last_seen_ts
