-- One row per user and client session.
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS plays,
    coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listen_time,
    count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
    list(page ORDER BY ts, item_in_session NULLS FIRST, page)[1] AS entry_page,
    list(page ORDER BY ts, item_in_session NULLS FIRST, page)[-1] AS exit_page
FROM ({{timed_events}}) WHERE session_id IS NOT NULL GROUP BY user_id, session_id
