-- The values of valid requests against the baseline, as served and as sent.
WITH requests AS MATERIALIZED ({{request_values}}),
old_values AS (SELECT feature, value FROM ({{stacked_values}}) WHERE batch_id = 0),
new_values AS (
    SELECT 'served' AS grp, feature, coalesce(value, 0) AS value FROM requests
    UNION ALL
    SELECT 'sent', feature, value FROM requests WHERE value IS NOT NULL),
gaps AS (
    SELECT feature, max(ks_d) FILTER (grp = 'served') AS ks_served,
        max(ks_d) FILTER (grp = 'sent') AS ks_sent
    FROM ({{ks_distances}}) GROUP BY feature)
SELECT feature, count(value) AS n_sent, count(id) - count(value) AS n_defaulted, baseline_mean,
    avg(coalesce(value, 0)) FILTER (id IS NOT NULL) AS served_mean, ks_served, ks_sent
FROM (SELECT feature, avg(value) AS baseline_mean FROM old_values GROUP BY feature)
LEFT JOIN requests USING (feature) LEFT JOIN gaps USING (feature)
GROUP BY feature, baseline_mean, ks_served, ks_sent
