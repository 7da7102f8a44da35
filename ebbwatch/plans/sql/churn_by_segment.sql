-- Churn by the last history event and by tenure.
WITH events AS ({{timed_events}}),
people AS (
    SELECT churn, page AS last_page, level, gender,
        ((ts - min(ts) OVER (PARTITION BY user_id)) // 604800000)::VARCHAR AS tenure_weeks
    FROM ({{history}})
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, page DESC, level DESC, gender DESC) = 1)
SELECT dimension, segment, count(*) AS users, sum(churn)::BIGINT AS churners,
    avg(churn) AS churn_rate, avg(churn) / (SELECT nullif(avg(churn), 0) FROM people) AS lift
FROM people UNPIVOT (segment FOR dimension IN (last_page, level, gender, tenure_weeks))
GROUP BY dimension, segment
