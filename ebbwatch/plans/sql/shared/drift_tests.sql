-- The Kolmogorov-Smirnov test of every feature of every batch. The exact p-value draws the pooled
-- values in random order and follows the probability that the gap stays below the observed one.
-- From a scaled distance of 3.2 on, p is below 1e-8 and is not worked out.
WITH RECURSIVE cells AS MATERIALIZED ({{stacked_values}}),
tests AS MATERIALIZED (
    SELECT batch_id AS grp, feature, (SELECT count(*) FROM baseline_features) AS n_old,
        count(*) AS n_new, count(value) AS present, count(*) FILTER (NOT isnan(value)) AS numbers
    FROM cells WHERE batch_id > 0 GROUP BY 1, 2),
old_values AS (SELECT feature, value FROM cells WHERE batch_id = 0),
new_values AS (
    SELECT grp, feature, value FROM cells JOIN tests USING (feature)
    WHERE grp = batch_id AND numbers = n_new),
distances AS MATERIALIZED (SELECT row_number() OVER () AS test, * FROM ({{ks_distances}})),
walks(test, n, m, steps, i, j, chance) AS (
    SELECT test, n, m, steps, 0, 0, 1::DOUBLE FROM distances
    WHERE greatest(n, m) <= 10000 AND scaled < 3.2
    UNION ALL
    SELECT test, n, m, steps, i + take_old, j + 1 - take_old,
        sum(chance * if(take_old = 1, n - i, m - j) / (n + m - i - j))
    FROM (SELECT *, unnest([0, 1]) AS take_old FROM walks)
    WHERE if(take_old = 1, i < n, j < m) AND abs((i + take_old) * m - (j + 1 - take_old) * n) < steps
    GROUP BY 1, 2, 3, 4, 5, 6)
SELECT grp AS batch_id, feature, n_old, n_new,
    CASE WHEN present = 0 THEN 'absent' WHEN numbers < n_new THEN 'incomplete'
         WHEN greatest(n_old, n_new) <= 10000 THEN 'exact' ELSE 'series' END AS method,
    ks_d,
    CASE WHEN scaled >= 3.2 THEN 0
         WHEN method = 'exact' THEN greatest(0, round(1 - coalesce(chance, 0), 10))
         WHEN scaled < 0.2 THEN 1
         ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 101)])
    END AS p
FROM tests LEFT JOIN distances USING (grp, feature)
LEFT JOIN (SELECT test, chance FROM walks WHERE i = n AND j = m) USING (test)
