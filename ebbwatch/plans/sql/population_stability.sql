-- The population stability index over the baseline's deciles.
WITH cells AS MATERIALIZED ({{stacked_values}}),
sorted AS (SELECT feature, list(value ORDER BY value) AS xs FROM cells WHERE batch_id = 0 GROUP BY 1),
deciles AS (
    SELECT feature, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sorted),
binned AS (
    SELECT batch_id, feature, (len(edges) + 1)::INT AS n_bins,
        if(isfinite(value), len([edge FOR edge IN edges IF edge < value]), NULL) AS bin
    FROM cells JOIN deciles USING (feature)),
shares AS (
    SELECT batch_id, feature, n_bins, slot, count(bin) AS n_new, count(*) - count(bin) AS n_missing,
        greatest(count(*) FILTER (bin = slot) / nullif(count(bin), 0), 0.0001) AS share
    FROM binned JOIN range(10) AS slots(slot) ON slot < n_bins GROUP BY 1, 2, 3, 4)
SELECT b.batch_id, feature, b.n_bins, b.n_new, b.n_missing,
    sum((b.share - a.share) * ln(b.share / a.share)) FILTER (b.n_new > 0) AS psi
FROM shares AS a JOIN shares AS b USING (feature, slot)
WHERE a.batch_id = 0 AND b.batch_id > 0 GROUP BY 1, 2, 3, 4, 5
