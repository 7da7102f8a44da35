-- The largest gap between old_values(feature, value) and each group of new_values(grp, ...).
-- The column steps is that gap times n times m, a whole number.
WITH pooled AS (
    SELECT grp, feature, value, 0 AS is_new
    FROM old_values JOIN (SELECT DISTINCT grp, feature FROM new_values) USING (feature)
    UNION ALL
    SELECT grp, feature, value, 1 FROM new_values),
running AS (
    SELECT grp, feature, sum(1 - is_new) OVER up AS a, sum(is_new) OVER up AS b,
        sum(1 - is_new) OVER whole AS n, sum(is_new) OVER whole AS m
    FROM pooled
    WINDOW whole AS (PARTITION BY grp, feature), up AS (PARTITION BY grp, feature ORDER BY value))
SELECT grp, feature, n::BIGINT AS n, m::BIGINT AS m, max(abs(a * m - b * n))::BIGINT AS steps,
    steps / nullif(n * m, 0) AS ks_d, ks_d * sqrt(n * m / (n + m)) AS scaled
FROM running GROUP BY grp, feature, n, m
