-- A record's features as one list.
[{{feature_columns}}]::DOUBLE[]
