-- Each user's first event in input order.
SELECT user_id, source, line_no, ts, page, level, gender,
    count(*) OVER (PARTITION BY user_id) AS event_count
FROM ({{clean_events}})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY source = 'full', line_no) = 1
