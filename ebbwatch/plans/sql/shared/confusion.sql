-- Confusion counts and ratios of each group of scored(grp, score, threshold, churn).
SELECT grp,
    count(*) FILTER (score > threshold AND churn = 1) AS tp,
    count(*) FILTER (score > threshold AND churn = 0) AS fp,
    count(*) FILTER (score <= threshold AND churn = 1) AS fn,
    count(*) FILTER (score <= threshold AND churn = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM scored GROUP BY grp
