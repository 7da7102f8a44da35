-- The drift between the feature tables at the 0.7 and 0.8 quantiles of event time.
WITH events AS ({{timed_events}}),
snapshots AS (SELECT * FROM ({{quantiles}}) WHERE pct IN (70, 80)),
cells AS MATERIALIZED (
    SELECT pct, feature, round(({{feature_list}})[input_no + 1], 6) AS value
    FROM ({{features_at_snapshots}}) JOIN snapshots USING (snapshot_ts), ({{feature_names}})),
old_values AS (SELECT feature, value FROM cells WHERE pct = 70),
new_values AS (SELECT pct AS grp, feature, value FROM cells WHERE pct = 80)
SELECT feature, n AS n_old, m AS n_new, avg(value) FILTER (pct = 70) AS mean_old,
    avg(value) FILTER (pct = 80) AS mean_new, ks_d, scaled > 1.3581 AS drifted
FROM ({{ks_distances}}) JOIN cells USING (feature) GROUP BY feature, n, m, ks_d, scaled
