-- The live model's metrics per batch, plan and threshold.
WITH models AS ({{live_run}}),
records AS MATERIALIZED (SELECT * FROM ({{finite_records}}) WHERE batch_id > 0 AND churn IN (0, 1)),
scored AS MATERIALIZED (
    SELECT struct_pack(batch_id, is_paid, pct) AS grp, round(churn_prob, 9) AS score,
        pct / 100 AS threshold, churn
    FROM records JOIN ({{probabilities}}) USING (id), (VALUES (30), (50)) AS thresholds(pct))
SELECT grp.batch_id, grp.is_paid, grp.pct AS threshold_pct, tp + fp + fn + tn AS n_rows,
    accuracy, "precision", recall, f1_score, roc_auc
FROM ({{confusion}}) JOIN ({{auc}}) USING (grp)
