-- Events, users and churners under five choices of snapshot.
WITH events AS ({{timed_events}})
SELECT pct AS quantile_pct, snapshot_ts,
    count(*) FILTER (ts <= snapshot_ts) AS history_events,
    count(*) FILTER (ts > snapshot_ts) AS outcome_events,
    count(DISTINCT user_id) FILTER (ts <= snapshot_ts) AS users,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (ts > snapshot_ts) AS churners,
    churners / users AS churn_rate
FROM events, ({{quantiles}}) GROUP BY pct, snapshot_ts
