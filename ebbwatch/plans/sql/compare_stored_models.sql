-- Every stored model's ROC-AUC on the baseline plus each batch.
WITH models AS (SELECT DISTINCT run_id FROM forest_nodes),
records AS MATERIALIZED (SELECT * FROM ({{finite_records}}) WHERE churn IN (0, 1)),
scored AS MATERIALIZED (
    SELECT struct_pack(judged, run_id) AS grp, round(churn_prob, 9) AS score, churn
    FROM records JOIN ({{probabilities}}) USING (id)
    JOIN (SELECT DISTINCT batch_id AS judged FROM fresh_features) ON batch_id IN (0, judged))
SELECT grp.judged AS batch_id, grp.run_id, n_rows, roc_auc,
    roc_auc IS NOT NULL
        AND row_number() OVER (PARTITION BY grp.judged ORDER BY roc_auc DESC, grp.run_id DESC) = 1
        AS best
FROM ({{auc}}) JOIN (SELECT grp, count(*) AS n_rows FROM scored GROUP BY grp) USING (grp)
