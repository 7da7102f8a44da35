-- The drift test of every feature of every batch.
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS drifted
FROM ({{drift_tests}})
