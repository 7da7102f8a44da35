-- The promotion rule, replayed run by run.
WITH RECURSIVE scored AS (
    SELECT run_id AS grp, churn_prob AS score, churn FROM holdout_scores
    WHERE churn_prob IS NOT NULL),
runs AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY run_id) AS turn, run_id, roc_auc
    FROM training_runs LEFT JOIN ({{auc}}) ON grp = run_id),
champions(turn, champion_run_id, champion_auc) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::DOUBLE
    UNION ALL
    SELECT runs.turn,
        if(roc_auc >= coalesce(champion_auc, 0), run_id, champion_run_id),
        if(roc_auc >= coalesce(champion_auc, 0), roc_auc, champion_auc)
    FROM champions JOIN runs ON runs.turn = champions.turn + 1)
SELECT run_id, roc_auc AS new_auc, earlier.champion_auc AS old_auc,
    later.champion_run_id IS NOT DISTINCT FROM run_id AS promoted, later.champion_run_id
FROM runs
JOIN champions AS earlier ON earlier.turn = runs.turn - 1
JOIN champions AS later ON later.turn = runs.turn
