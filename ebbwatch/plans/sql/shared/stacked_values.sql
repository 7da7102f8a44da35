-- One row per feature of every record of the baseline (batch 0) and the new batches.
SELECT batch_id, user_id, churn, feature, input_no, ({{feature_list}})[input_no + 1] AS value
FROM ({{stacked_batches}}), ({{feature_names}})
