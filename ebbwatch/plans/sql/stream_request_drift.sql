-- Each day's sent values against the baseline.
WITH requests AS MATERIALIZED (
    SELECT received_at::DATE AS grp, * FROM ({{request_values}}) WHERE received_at IS NOT NULL),
old_values AS (SELECT feature, value FROM ({{stacked_values}}) WHERE batch_id = 0),
new_values AS (SELECT grp, feature, value FROM requests WHERE value IS NOT NULL)
SELECT grp AS request_date, n_requests AS requests,
    count(*) FILTER (scaled > 1.3581)::INT AS drifted_features, max(ks_d) AS max_ks_d,
    drifted_features >= 3 AS retrain
FROM (SELECT grp, count(DISTINCT id) AS n_requests FROM requests GROUP BY grp)
LEFT JOIN ({{ks_distances}}) USING (grp)
GROUP BY grp, n_requests
