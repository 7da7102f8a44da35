-- Each artist's audience before the snapshot, and its churn.
WITH events AS ({{timed_events}})
SELECT artist, count(*) AS plays, coalesce(sum(length), 0) AS listen_time,
    count(DISTINCT user_id) AS listeners, count(DISTINCT user_id) FILTER (churn = 1) AS churners,
    churners / listeners AS churn_rate
FROM ({{history}}) WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
