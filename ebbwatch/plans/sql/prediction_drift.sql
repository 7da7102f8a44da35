-- The live model's scores in each batch, against those of the baseline.
WITH models AS ({{live_run}}), records AS MATERIALIZED ({{finite_records}}),
new_values AS MATERIALIZED (
    SELECT batch_id AS grp, 'score' AS feature, round(churn_prob, 9) AS value
    FROM records JOIN ({{probabilities}}) USING (id)),
old_values AS (SELECT feature, value FROM new_values WHERE grp = 0)
SELECT grp AS batch_id, n_rows, count(value) AS n_scored, avg(value) AS mean_prob,
    avg((value > 0.3)::INT) AS flagged_share, avg((value > 0.5)::INT) AS predicted_share, ks_d
FROM (SELECT batch_id AS grp, count(*) AS n_rows FROM ({{stacked_batches}}) GROUP BY 1)
LEFT JOIN new_values USING (grp) LEFT JOIN ({{ks_distances}}) USING (grp)
GROUP BY grp, n_rows, ks_d
