-- How the baseline's scores move when one feature is set to 0.
WITH models AS ({{live_run}}),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, user_id, zeroed,
        [if(slot = zeroed + 1, 0, x) FOR x, slot IN {{feature_list}}] AS inputs
    FROM baseline_features, range(-1, 23) AS variants(zeroed)),
scores AS (
    SELECT zeroed AS input_no, churn_prob AS later,
        max(churn_prob) FILTER (zeroed = -1) OVER (PARTITION BY user_id) AS earlier
    FROM records JOIN ({{probabilities}}) USING (id))
SELECT feature, avg(later - earlier) AS mean_change, avg(abs(later - earlier)) AS mean_abs_change,
    max(abs(later - earlier)) AS max_abs_change,
    count(*) FILTER (earlier <= 0.5 AND later > 0.5) AS flips_to_churn,
    count(*) FILTER (earlier > 0.5 AND later <= 0.5) AS flips_to_stay
FROM scores JOIN ({{feature_names}}) USING (input_no) GROUP BY feature
