"""Compute the exact ROC-AUC with a single global sort.

Each batch of sorted scores is pre-aggregated within its partition into counts of churners, retained users
and concordant pairs. Only these partial aggregates are then combined per group. A concordant pair counts
as two points and a tie as one. Points are stored as decimals because the total can overflow a long and
equal AUCs must compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField, StructType

from ebbwatch.functions.sql import named_columns


def compute_auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Return ``roc_auc`` and the sums of the integer ``sum_exprs`` per group. AUC is null for single-class groups.

    ``counts_df`` has one row per group and ``churn_prob``, with ``churners`` and ``retained`` counts.
    """
    keys = [*group_cols, "churn_prob"]
    sorted_df = counts_df.select(
        *keys, *named_columns(pos="churners", neg="retained", **sum_exprs)
    ).orderBy(*keys)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_reduce_sorted_batch(batch, keys) for batch in batches)

    schema = StructType([*sorted_df.schema, StructField("points", DecimalType(38, 0))])
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    points_expr = "sum(points + CAST(pos AS decimal(19, 0)) * (2 * neg_before))"
    return (
        sorted_df.mapInArrow(reduce_batches, schema)
        .selectExpr(
            "*",
            f"sum(neg) OVER ({partition_clause} ORDER BY churn_prob) - neg AS neg_before",
        )
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in sum_exprs},
                roc_auc=f"try_divide(double({points_expr}), 2D * sum(pos) * sum(neg))",
            )
        )
    )


def _reduce_sorted_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Aggregate a sorted batch to one row per group, keyed by the group's lowest score."""
    is_group_start = np.arange(len(batch)) == 0
    for name in keys[:-1]:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    counts = {
        name: batch[name].to_numpy() for name in batch.column_names if name not in keys
    }
    neg_before = np.cumsum(counts["neg"]) - counts["neg"]
    neg_before -= neg_before[group_starts][np.cumsum(is_group_start) - 1]
    points = np.add.reduceat(
        counts["pos"].astype(object) * (2 * neg_before + counts["neg"]), group_starts
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(group_starts) for name in keys},
            **{
                name: np.add.reduceat(values, group_starts)
                for name, values in counts.items()
            },
            "points": pa.array(points, pa.decimal128(38, 0)),
        }
    )
