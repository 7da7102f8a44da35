"""Isotonic calibration: a non-decreasing least-squares mapping from scores to churn rates.

The pool adjacent violators algorithm (PAVA) can merge blocks in any order. Each task therefore pools
its own range of the sorted scores, and a second pass pools the few remaining blocks per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import named_columns
from ebbwatch.operators.evaluation import count_labels_by_score
from ebbwatch.runtime import materialize

# Number of equal-width buckets over [0, 1]. The bucket is the join key between scores and curve segments.
_NUM_SCORE_BUCKETS = 1024


def fit_isotonic_regression(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit each group of ``count_labels_by_score``, returning a ``value`` per ``low`` to ``high`` range."""
    points = counts.select(
        *group_cols,
        *named_columns(
            low="churn_prob",
            high="churn_prob",
            churners="churners",
            n="churners + retained",
        ),
    )

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pool_adjacent_violators(pa.table(batch)).to_batches()

    blocks = points.orderBy(*group_cols, "low").mapInArrow(pool_batches, points.schema)
    fitted = blocks.groupBy(*group_cols).applyInArrow(
        lambda table: _pool_adjacent_violators(table.sort_by("low")), points.schema
    )
    return fitted.selectExpr(
        *group_cols, "low", "high", "n AS n_rows", "churners / n AS value"
    )


def calibrate(
    scores: DataFrame, isotonic_fit: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_prob`` by linear interpolation, clamped to the fitted range; null without a fit."""
    over_clause = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY low)"
    segments = (
        isotonic_fit.select(
            *group_cols,
            "high",
            "value",
            *named_columns(
                low=f"if(lag(low) {over_clause} IS NULL, 0D, low)",
                next_low=f"coalesce(lead(low) {over_clause}, 2D)",
                next_value=f"coalesce(lead(value) {over_clause}, value)",
            ),
        )
        .selectExpr(
            *group_cols,
            "value AS y0",
            "stack(2, low, high, value, high, next_low, next_value) AS (x0, x1, y1)",
        )
        .selectExpr("*", f"explode(sequence({_cell('x0')}, {_cell('x1')})) AS _cell")
    )
    curve = materialize(segments).alias("curve")
    bucketed_scores = scores.selectExpr("*", f"{_cell('churn_prob')} AS _cell").alias(
        "scores"
    )
    keys_match = " AND ".join(
        f"scores.{key} = curve.{key}" for key in [*group_cols, "_cell"]
    )
    joined = bucketed_scores.join(
        curve, F.expr(f"{keys_match} AND churn_prob >= x0 AND churn_prob < x1"), "left"
    )
    interpolation_expr = (
        "least(y0 + (y1 - y0) * (churn_prob - x0) / (x1 - x0), y1) AS calibrated_prob"
    )
    return joined.selectExpr("scores.*", interpolation_expr).drop("_cell")


def cross_calibrate(scores: DataFrame) -> DataFrame:
    """Calibrate each fold's scores using a fit on the other folds of its run. Unscored rows are dropped."""
    counts = materialize(count_labels_by_score(scores, ["run_id", "fold"]))
    folds = materialize(counts.select("run_id", "fold").distinct())
    other_fold_counts = (
        counts.withColumnRenamed("fold", "counted_in")
        .join(folds, "run_id")
        .filter("fold != counted_in")
        .groupBy("run_id", "fold", "churn_prob")
        .agg(*named_columns(churners="sum(churners)", retained="sum(retained)"))
    )
    group_cols = ["run_id", "fold"]
    return calibrate(
        scores.filter("churn_prob IS NOT NULL"),
        fit_isotonic_regression(other_fold_counts, group_cols),
        group_cols,
    )


def _cell(score: str) -> str:
    return f"int(least({score}, 1D) * {_NUM_SCORE_BUCKETS})"


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge sorted (group columns..., low, high, churners, n) rows until each group's rates strictly increase."""
    pooled: list[tuple] = []
    for *group, low, high, churners, n in zip(*blocks.to_pydict().values()):
        while pooled:
            *prev_group, prev_low, _, prev_churners, prev_n = pooled[-1]
            if prev_group != group or prev_churners * n < churners * prev_n:
                break
            pooled.pop()
            low = prev_low
            churners = churners + prev_churners
            n = n + prev_n
        pooled.append((*group, low, high, churners, n))
    return pa.Table.from_pylist(
        [dict(zip(blocks.column_names, row)) for row in pooled], blocks.schema
    )
