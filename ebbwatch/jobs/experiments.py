"""Jobs that record metrics and promotion decisions for past training runs from their held-out scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.models.registry import RUN_COLUMNS, RunLog
from ebbwatch.operators import evaluation
from ebbwatch.sources.incremental import StepTable


def record_runs(runs: DataFrame, scores: DataFrame, path: str) -> DataFrame:
    """Append new runs and their metrics to the run log at ``path`` and return the full log."""
    run_log = RunLog(runs.sparkSession, path)
    fold_metrics = evaluation.compute_fold_metrics(run_log.unrecorded(scores), runs)
    summaries = evaluation.summarize_folds(fold_metrics, ["run_id"])
    run_log.append(runs.join(summaries, "run_id", "left").fillna(0, "scored_folds"))
    return run_log.read().select(*RUN_COLUMNS)


def record_promotions(runs: DataFrame, scores: DataFrame, path: str) -> DataFrame:
    """Append promotion decisions for new runs to the log at ``path`` and return the full log.

    Existing decisions are left unchanged, and their runs' AUC is not recomputed.
    """
    promotion_log = StepTable(runs.sparkSession, path)
    if promotion_log.steps():
        recorded_runs = promotion_log.read().select("run_id", "new_auc")
    else:
        recorded_runs = runs.selectExpr("run_id", "double(NULL) AS new_auc").filter(
            "false"
        )

    def exclude_recorded_runs(df: DataFrame) -> DataFrame:
        return df.join(recorded_runs.select("run_id"), "run_id", "left_anti")

    aucs = evaluation.roc_auc(exclude_recorded_runs(scores), ["run_id"])
    pending_runs = (
        exclude_recorded_runs(runs)
        .join(aucs, "run_id", "left")
        .selectExpr("run_id", "roc_auc AS new_auc")
    )
    promotion_log.append(
        exclude_recorded_runs(
            evaluation.promotion_history(recorded_runs.union(pending_runs))
        )
    )
    return promotion_log.read()
