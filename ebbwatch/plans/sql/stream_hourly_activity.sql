-- Traffic per hour and page over the full log.
SELECT ts // 3600000 * 3600000 AS hour_ts, page, count(*) AS n_events,
    count(DISTINCT user_id) AS users, count(*) FILTER (level = 'paid') AS paid_events,
    count(*) FILTER (status IS DISTINCT FROM 200) AS errors
FROM ({{streamed_events}}) GROUP BY 1, 2
