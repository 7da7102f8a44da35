-- The run of the live model.
SELECT max(run_id) AS run_id FROM forest_nodes
