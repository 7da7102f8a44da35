-- The metrics of every fold of every run.
{{metrics_per_fold}}
