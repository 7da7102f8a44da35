-- Each user's trailing counts at their last event of each day.
WITH events AS ({{timed_events}}),
anchors AS (
    SELECT user_id, epoch_ms(ts)::DATE AS event_date, max(ts) AS anchor_ts FROM events GROUP BY ALL)
SELECT user_id, event_date, anchor_ts,
    count(*) FILTER (anchor_ts - ts <= 604800000) AS events_last_7d,
    count(*) AS events_last_30d,
    count(*) FILTER (page = 'NextSong') AS songs_last_30d
FROM anchors JOIN events USING (user_id)
WHERE anchor_ts - ts BETWEEN 0 AND 2592000000
GROUP BY user_id, event_date, anchor_ts
