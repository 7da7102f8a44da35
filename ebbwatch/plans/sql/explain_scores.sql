-- The three features that raise each baseline user's score most.
WITH models AS ({{live_run}}),
records AS (SELECT user_id AS id, {{feature_list}} AS inputs FROM baseline_features),
paths AS MATERIALIZED ({{tree_paths}}),
scores AS (
    SELECT id AS user_id, avg(value) AS churn_prob, count(*) AS n_trees
    FROM paths WHERE is_leaf GROUP BY id),
credits AS (
    SELECT id AS user_id, via AS feature, sum(value - parent_value) AS credit
    FROM paths GROUP BY id, via),
contributions AS (
    SELECT user_id, feature, value AS feature_value,
        coalesce(credit, 0) / n_trees AS contribution, churn_prob
    FROM ({{stacked_values}}) JOIN scores USING (user_id) LEFT JOIN credits USING (user_id, feature)
    WHERE batch_id = 0)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(contribution, 9) DESC, feature)::INT
        AS place,
    feature, feature_value, contribution, churn_prob
FROM contributions QUALIFY place <= 3
