-- The ROC-AUC of each group of scored(grp, score, churn), from the churners' average ranks.
SELECT grp,
    (sum(churn * midrank) - sum(churn) * (sum(churn) + 1) / 2)
        / nullif(sum(churn) * sum(1 - churn), 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score)
        + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS midrank
    FROM scored)
GROUP BY grp
