-- Linear and rank correlation of every two of the features and the label.
WITH cells AS (
    SELECT user_id, feature, value FROM ({{stacked_values}}) WHERE batch_id = 0
    UNION ALL
    SELECT user_id, 'churn', churn FROM baseline_features),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
    FROM cells)
SELECT a.feature AS column_a, b.feature AS column_b,
    nullif(corr(a.value, b.value), 'NaN') AS pearson,
    nullif(corr(a.midrank, b.midrank), 'NaN') AS spearman
FROM ranked AS a JOIN ranked AS b ON a.user_id = b.user_id AND a.feature < b.feature
GROUP BY 1, 2
