"""Evaluation and comparison of stored forests on labelled feature records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ebbwatch.config import EVALUATION_THRESHOLD, SERVING_THRESHOLD
from ebbwatch.functions.sql import literal_list, named_columns
from ebbwatch.models.forest import Forest
from ebbwatch.models.scoring import score_with_models, with_rounded_scores
from ebbwatch.operators import evaluation
from ebbwatch.operators.ordered import with_running_totals
from ebbwatch.operators.records import (
    get_batch_ids,
    union_batches,
    filter_usable_records,
)
from ebbwatch.runtime import materialize
from ebbwatch.schema import BASELINE_BATCH_ID


def compute_aucs(records: DataFrame, *forests: Forest) -> list[float | None]:
    """Compute each forest's ROC-AUC on the same labelled records, or ``None`` if a class is missing."""
    scores = score_with_models(records, dict(enumerate(forests)), "model", ["churn"])
    aucs = {
        row.model: row.roc_auc
        for row in evaluation.roc_auc(scores, ["model"]).collect()
    }
    return [aucs.get(index) for index in range(len(forests))]


def compare_on_batches(
    forest_groups: Iterable[Sequence[Forest]], baseline: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute every forest's ROC-AUC on the baseline plus each batch, and flag the ``best`` per batch.

    The baseline is scored and ranked once per forest. Pairs within the baseline are reused for every
    batch, and a batch adds only the pairs that include one of its rows. The scores of each group of
    forests are materialized before the next is loaded, so the forests need not all fit in memory.
    """
    records = filter_usable_records(union_batches(baseline, batches))
    group_scores = (
        materialize(
            score_with_models(
                records, {f.run_id: f for f in forests}, "run_id", ["batch_id", "churn"]
            )
        )
        for forests in forest_groups
    )
    scores = reduce(DataFrame.union, group_scores)
    is_baseline = f"batch_id = {BASELINE_BATCH_ID}"
    ranked = with_running_totals(
        evaluation.count_labels_by_score(scores, ["run_id", "batch_id"]),
        ["run_id"],
        ["churn_prob"],
        {
            "old_pos": f"if({is_baseline}, churners, 0)",
            "old_neg": f"if({is_baseline}, retained, 0)",
            "neg": "retained",
        },
        within={"neg": ["batch_id"]},
    )
    # A concordant pair counts as two points and a tied pair as one.
    churners, retained = (
        f"CAST({name} AS decimal(19, 0))" for name in ("churners", "retained")
    )
    within_batch_points = f"{churners} * (2 * neg_upto - neg)"
    cross_batch_points = f"""{churners} * (old_neg_below + old_neg_upto)
        + {retained} * (2 * old_pos_total - old_pos_below - old_pos_upto)"""
    target_batch_ids = f"if({is_baseline}, array({literal_list(get_batch_ids(batches))}), array(batch_id))"
    auc_window = "PARTITION BY batch_id ORDER BY roc_auc DESC, run_id DESC"
    return (
        ranked.groupBy("run_id", "batch_id")
        .agg(
            *named_columns(
                points=f"sum({within_batch_points} + if({is_baseline}, 0, {cross_batch_points}))",
                pos="sum(churners)",
                neg="sum(retained)",
            )
        )
        .selectExpr(
            f"explode({target_batch_ids}) AS batch_id", "run_id", "points", "pos", "neg"
        )
        .groupBy("batch_id", "run_id")
        .agg(
            *named_columns(
                n_rows="sum(pos + neg)",
                roc_auc="try_divide(double(sum(points)), 2D * sum(pos) * sum(neg))",
            )
        )
        .selectExpr(
            "*", f"roc_auc IS NOT NULL AND row_number() OVER ({auc_window}) = 1 AS best"
        )
    )


def compute_metrics_by_plan(forest: Forest, batches: DataFrame) -> DataFrame:
    """Compute classification metrics per batch and plan (free or paid) at both decision thresholds."""
    group_cols = ["batch_id", "is_paid"]
    threshold_pcts = ", ".join(
        str(round(100 * t)) for t in (EVALUATION_THRESHOLD, SERVING_THRESHOLD)
    )
    scores = with_rounded_scores(
        filter_usable_records(batches), forest, [*group_cols, "churn"]
    )
    counts = evaluation.count_labels_by_score(scores, group_cols)
    per_threshold = counts.selectExpr(
        "*", f"explode(array({threshold_pcts})) AS threshold_pct"
    )
    metrics = evaluation.compute_metrics_from_counts(
        per_threshold, [*group_cols, "threshold_pct"], "threshold_pct / 100D"
    )
    return metrics.selectExpr(
        *group_cols,
        "threshold_pct",
        "tp + fp + fn + tn AS n_rows",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
    )
