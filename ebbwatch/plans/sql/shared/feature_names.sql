-- The names of the 23 features, with their positions from 0.
SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INT AS input_no
FROM (SELECT json_keys(to_json(struct_pack({{feature_columns}}))) AS names
      FROM (SELECT max(COLUMNS(*)) FROM baseline_features))
