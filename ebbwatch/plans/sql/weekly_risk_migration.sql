-- Users by their risk band a week before the latest event and at it.
WITH events AS ({{timed_events}}), models AS ({{live_run}}),
snapshots AS (
    SELECT unnest([false, true]) AS is_now, unnest([latest - 604800000, latest]) AS snapshot_ts
    FROM (SELECT max(ts) AS latest FROM events)),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, user_id, is_now, is_paid, {{feature_list}} AS inputs
    FROM ({{features_at_snapshots}}) JOIN snapshots USING (snapshot_ts)),
banded AS MATERIALIZED (
    SELECT *, CASE WHEN churn_prob > 0.5 THEN 'high' WHEN churn_prob > 0.3 THEN 'flagged' ELSE 'low' END
        AS band
    FROM records JOIN ({{probabilities}}) USING (id))
SELECT coalesce(a.band, 'new') AS from_band, b.band AS to_band, count(*) AS users,
    sum(b.is_paid)::BIGINT AS ever_paid_users, avg(b.churn_prob - a.churn_prob) AS mean_change
FROM banded AS b LEFT JOIN banded AS a ON a.user_id = b.user_id AND NOT a.is_now
WHERE b.is_now GROUP BY 1, 2
