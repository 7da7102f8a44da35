-- Silences longer than each number of days, and how many ended in a return.
WITH times AS (SELECT DISTINCT user_id, ts FROM ({{timed_events}})),
gaps AS (
    SELECT user_id, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts,
        coalesce(next_ts, max(ts) OVER ()) - ts AS silent_ms
    FROM times)
SELECT silent_days, count(user_id) AS silences, count(DISTINCT user_id) AS users,
    count(next_ts) AS returned, returned / nullif(silences, 0) AS return_rate
FROM (VALUES (1), (3), (7), (14), (30)) AS lengths(silent_days)
LEFT JOIN gaps ON silent_ms > silent_days * 86400000::BIGINT
GROUP BY silent_days
