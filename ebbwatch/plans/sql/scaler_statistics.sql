-- Each feature's mean and scale over the baseline.
SELECT feature, input_no, count(*) AS n_rows, avg(value) AS mean,
    if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS scale
FROM ({{stacked_values}}) WHERE batch_id = 0 GROUP BY feature, input_no
