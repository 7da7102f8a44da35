-- The balance of the classes in the baseline and in each batch.
SELECT batch_id, churn, n_rows, n_rows / sum(n_rows) OVER batch AS share,
    sum(n_rows) OVER batch / (count(*) OVER batch * n_rows) AS weight
FROM (SELECT batch_id, churn, count(*) AS n_rows FROM ({{stacked_batches}})
      WHERE churn IN (0, 1) GROUP BY ALL)
WINDOW batch AS (PARTITION BY batch_id)
