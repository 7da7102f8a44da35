-- Every node that each of records(id, inputs) visits in the trees of models(run_id).
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT n.run_id, tree_no, node_no, is_leaf, cut, mean, scale, feature, f.input_no + 1 AS slot,
        weight_churn / (weight_stay + weight_churn) AS value
    FROM forest_nodes AS n
    JOIN models USING (run_id)
    LEFT JOIN model_inputs USING (run_id, input_no)
    LEFT JOIN ({{feature_names}}) AS f USING (feature)),
visits AS (
    SELECT id, run_id, tree_no, node_no, NULL::VARCHAR AS via, NULL::DOUBLE AS parent_value
    FROM records, nodes WHERE node_no = 1
    UNION ALL
    SELECT id, run_id, tree_no, 2 * node_no + ((inputs[slot] - mean) / scale > cut)::INT,
        feature, value
    FROM visits JOIN nodes USING (run_id, tree_no, node_no) JOIN records USING (id)
    WHERE NOT is_leaf)
SELECT id, run_id, tree_no, is_leaf, value, via, parent_value
FROM visits JOIN nodes USING (run_id, tree_no, node_no)
