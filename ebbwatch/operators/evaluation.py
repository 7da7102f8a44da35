"""Model evaluation metrics, computed from the score ``churn_prob`` and the true label ``churn``.

Rows without a score are skipped. Precision, recall and F1 treat churn as the positive class and are 0
when undefined. A row is predicted positive if its score is strictly above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ebbwatch.functions.numbers import divide_or_zero
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.operators.auc import compute_auc_from_counts
from ebbwatch.operators.ordered import with_running_totals, with_positions
from ebbwatch.schema import METRICS

_CLASS_COUNTS = {"churners": "count_if(churn = 1)", "retained": "count_if(churn = 0)"}


def _filter_scored(scores: DataFrame) -> DataFrame:
    return scores.filter("churn_prob IS NOT NULL")


def _confusion_exprs(predicts_churn: str) -> dict[str, str]:
    return {
        "tp": f"if({predicts_churn}, churners, 0)",
        "fp": f"if({predicts_churn}, retained, 0)",
        "fn": f"if({predicts_churn}, 0, churners)",
        "tn": f"if({predicts_churn}, 0, retained)",
    }


def _confusion_aggregates(predicts_churn: str) -> list[Column]:
    return named_columns(
        **{
            name: f"sum({expr})"
            for name, expr in _confusion_exprs(predicts_churn).items()
        }
    )


def _precision_recall_f1_columns() -> list[Column]:
    return named_columns(
        precision=divide_or_zero("tp", "tp + fp"),
        recall=divide_or_zero("tp", "tp + fn"),
        f1_score=divide_or_zero("2 * tp", "2 * tp + fp + fn"),
    )


def count_labels_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``churners`` and ``retained`` users per group and distinct score."""
    return (
        _filter_scored(scores)
        .groupBy(*group_cols, "churn_prob")
        .agg(*named_columns(**_CLASS_COUNTS))
    )


def with_cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add running totals of churners (``pos``) and retained users (``neg``) to ``count_labels_by_score`` output."""
    return with_running_totals(
        counts, group_cols, ["churn_prob"], {"pos": "churners", "neg": "retained"}
    )


def compute_cumulative_score_counts(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct score, with running totals in ascending score order."""
    return with_cumulative_counts(count_labels_by_score(scores, group_cols), group_cols)


def roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC: the share of concordant (churned, retained) pairs, with ties counting half.

    The result is null for a single-class group.
    """
    return compute_auc_from_counts(
        count_labels_by_score(scores, group_cols),
        group_cols,
        n_rows="churners + retained",
    )


def compute_metrics_from_counts(
    counts: DataFrame, group_cols: Sequence[str], threshold_expr: str
) -> DataFrame:
    """Compute confusion counts and metrics from ``count_labels_by_score``. ``threshold_expr`` is SQL."""
    confusion_exprs = _confusion_exprs(f"churn_prob > {threshold_expr}")
    totals = compute_auc_from_counts(counts, group_cols, **confusion_exprs)
    accuracy = named_columns(accuracy="(tp + tn) / (tp + fp + fn + tn)")
    return totals.select(
        *group_cols,
        *confusion_exprs,
        *accuracy,
        *_precision_recall_f1_columns(),
        "roc_auc",
    )


def compute_classification_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and ROC-AUC per group at a fixed threshold."""
    return compute_metrics_from_counts(
        count_labels_by_score(scores, group_cols), group_cols, literal(float(threshold))
    )


def compute_fold_metrics(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for every fold of the given runs, using each run's own ``threshold``."""
    group_cols = ["run_id", "fold"]
    counts = count_labels_by_score(scores, group_cols).join(
        runs.select("run_id", "threshold"), "run_id"
    )
    return compute_metrics_from_counts(counts, group_cols, "threshold")


def summarize_folds(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each metric's unweighted mean and population standard deviation per group, ignoring null folds."""
    aggregates = {"scored_folds": "int(count(*))"}
    for metric in METRICS:
        aggregates |= {
            metric: f"avg({metric})",
            f"{metric}_std": f"stddev_pop({metric})",
        }
    return metrics.groupBy(*group_cols).agg(*named_columns(**aggregates))


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row per metric with its ``mean``, ``std`` and number of non-null ``folds``."""
    metric_structs = ", ".join(
        f"named_struct('metric', '{m}', 'mean', avg({m}), 'std', stddev_pop({m}), "
        f"'folds', int(count({m})))"
        for m in METRICS
    )
    return metrics.selectExpr(f"array({metric_structs}) AS metrics").selectExpr(
        "inline(metrics)"
    )


def sweep_thresholds(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate every threshold from 0% to 100%, flagging the lowest one with the highest F1 as ``best``.

    Scores are bucketed by the highest threshold they exceed, so the sweep needs at most 102 rows per group.
    """
    nearest_pct = "int(rint(churn_prob * 100))"
    passed_pct = (
        f"if(churn_prob > {nearest_pct} / 100D, {nearest_pct}, {nearest_pct} - 1)"
    )
    f1_window = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY f1_score DESC, threshold_pct"
    )
    return (
        _filter_scored(scores)
        .groupBy(*group_cols, *named_columns(passed_pct=passed_pct))
        .agg(*named_columns(**_CLASS_COUNTS))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .groupBy(*group_cols, "threshold_pct")
        .agg(*_confusion_aggregates("passed_pct >= threshold_pct"))
        .select("*", *_precision_recall_f1_columns())
        .selectExpr("*", f"row_number() OVER ({f1_window}) = 1 AS best")
    )


def compute_roc_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return (
        compute_cumulative_score_counts(scores, group_cols)
        .selectExpr(
            "*", "pos_total - pos_upto + pos AS tp", "neg_total - neg_upto + neg AS fp"
        )
        .selectExpr(
            *group_cols,
            "churn_prob AS score",
            "tp",
            "fp",
            "try_divide(tp, pos_total) AS recall",
            "try_divide(fp, neg_total) AS false_positive_rate",
            "tp / (tp + fp) AS precision",
        )
    )


def compute_calibration_bins(
    scores: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed churn rate and Brier score per equal-width bin."""
    return (
        _filter_scored(scores)
        .groupBy(
            *group_cols,
            *named_columns(
                bin=f"int(least(floor({n_bins} * churn_prob), {n_bins - 1}))"
            ),
        )
        .agg(
            *named_columns(
                users="count(*)",
                churners="count_if(churn = 1)",
                mean_prob="avg(churn_prob)",
                churn_rate="avg(churn)",
                brier="avg((churn_prob - churn) * (churn_prob - churn))",
            )
        )
    )


def compute_lift_deciles(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative gain per decile, ranking by descending score with ties broken by user ID."""
    scored_users = _filter_scored(scores).selectExpr(
        *group_cols, "user_id", "churn", "0D - churn_prob AS safety"
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    total_churners = f"sum(churners) OVER ({group_window})"
    return (
        with_positions(scored_users, group_cols, ["safety", "user_id"])
        .groupBy(
            *group_cols, *named_columns(decile="int(1 + 10 * position DIV group_size)")
        )
        .agg(
            *named_columns(
                users="count(*)",
                churners="count_if(churn = 1)",
                min_prob="0D - max(safety)",
            )
        )
        .select(
            "*",
            *named_columns(
                lift=f"try_divide(churners / users, {total_churners} / sum(users) OVER ({group_window}))",
                captured=f"try_divide(sum(churners) OVER ({group_window} ORDER BY decile), {total_churners})",
            ),
        )
    )


def promotion_history(aucs: DataFrame) -> DataFrame:
    """Replay the model promotion rule over one row per run, with ``run_id`` and ``new_auc``.

    A run is promoted if its AUC is at least the champion's, so the champion is always the latest run
    with the highest AUC so far. A run with a null AUC is never promoted.
    """
    prior_runs_window = (
        "ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        aucs.selectExpr(
            "run_id", "new_auc", f"max(new_auc) OVER ({prior_runs_window}) AS old_auc"
        )
        .selectExpr("*", "(new_auc >= coalesce(old_auc, 0)) IS TRUE AS promoted")
        .selectExpr(
            "*",
            "max(if(promoted, run_id, NULL)) OVER (ORDER BY run_id) AS champion_run_id",
        )
    )
