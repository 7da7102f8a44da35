-- The ROC-AUC of each feature taken as a score.
WITH scored AS (
    SELECT feature AS grp, value AS score, churn FROM ({{stacked_values}}) WHERE batch_id = 0)
SELECT grp AS feature, roc_auc, greatest(roc_auc, 1 - roc_auc) AS strength,
    row_number() OVER (ORDER BY round(strength, 9) DESC, grp)::INT AS place
FROM ({{auc}})
