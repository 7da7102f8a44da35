-- Each user's longest runs of events on one plan.
WITH marked AS (
    SELECT user_id, ts, level,
        level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS opens
    FROM ({{timed_events}})),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, level)::BIGINT AS spell_no
    FROM marked)
SELECT user_id, spell_no, level, min(ts) AS from_ts,
    lead(min(ts)) OVER (PARTITION BY user_id ORDER BY spell_no) AS to_ts, count(*) AS n_events
FROM numbered GROUP BY user_id, spell_no, level
