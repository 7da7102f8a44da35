-- The mean impurity decrease of every input of every stored model.
WITH costs AS (
    SELECT *, 2 * weight_stay * weight_churn / (weight_stay + weight_churn) AS cost
    FROM forest_nodes),
gains AS (
    SELECT p.run_id, p.tree_no, p.input_no, p.cost - sum(c.cost) AS gain,
        sum(gain) OVER (PARTITION BY p.run_id, p.tree_no) AS tree_gain
    FROM costs AS p
    JOIN costs AS c ON c.run_id = p.run_id AND c.tree_no = p.tree_no AND c.node_no // 2 = p.node_no
    WHERE NOT p.is_leaf
    GROUP BY p.run_id, p.tree_no, p.node_no, p.input_no, p.cost),
trees AS (
    SELECT run_id, count(DISTINCT tree_no) AS n_trees FROM gains WHERE tree_gain > 0 GROUP BY 1)
SELECT run_id, feature,
    coalesce(sum(gain / tree_gain) FILTER (tree_gain > 0) / max(n_trees), 0) AS importance,
    count(gain) AS n_splits,
    row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 9) DESC, feature)::INT AS place
FROM model_inputs LEFT JOIN gains USING (run_id, input_no) LEFT JOIN trees USING (run_id)
GROUP BY run_id, feature
