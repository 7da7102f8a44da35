-- The sessions of the full log, broken at gaps of more than 30 minutes.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM ({{streamed_events}})),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS plays,
    coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listen_time
FROM numbered GROUP BY user_id, session_no
