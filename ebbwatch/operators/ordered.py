"""Distributed running totals for groups that are too large for a single task.

A window partitioned by run, fold, class or feature would sort each entire group in one task. Instead,
rows are range-partitioned into slices, each slice gets an offset equal to the total of the preceding
slices, and the window runs within each slice. Used for ranks, quantiles, ROC curves and drift tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import named_columns
from ebbwatch.runtime import materialize

SLICE_COLUMN = "_slice"

# Fixed slice count, so that the pseudo-random order is reproducible regardless of cluster size.
NUM_SHUFFLE_SLICES = 4096

# Number of salt buckets for joining ranks back to users, to mitigate skew on common values such as 0.
TIE_SALT_BUCKETS = 64


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add a slice ID. Slices are roughly equal in size and never split ties.

    Spark resamples the range boundaries on every evaluation, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    within: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add running totals per group, in ascending ``order_by`` order.

    ``value_exprs`` maps names to SQL expressions. Each name ``x`` adds the columns ``x`` (the value),
    ``x_below`` (the sum over preceding rows), ``x_upto`` (the sum including the row and its ties) and
    ``x_total`` (the group total). ``within`` maps a name to additional partition columns for that
    sum. Tied rows are processed in the same task, so pre-aggregate heavily repeated values.
    """
    sliced = (
        df
        if SLICE_COLUMN in df.columns
        else materialize(assign_range_slices(df, [*group_by, *order_by]))
    )
    partition_keys = {
        name: (*group_by, *(within or {}).get(name, ())) for name in value_exprs
    }
    data_rows = sliced.select("*", *named_columns(**value_exprs, _is_data="true"))

    # Union each slice's offset in as an extra leading row, which avoids a join or broadcast.
    combined = data_rows
    for key in dict.fromkeys(partition_keys.values()):
        offsets = _compute_slice_offsets(
            data_rows,
            key,
            [name for name in value_exprs if partition_keys[name] == key],
        )
        combined = combined.unionByName(offsets, allowMissingColumns=True)

    total_exprs = {}
    for name, key in partition_keys.items():
        window = f"PARTITION BY {', '.join([*key, SLICE_COLUMN])} ORDER BY _is_data, {', '.join(order_by)}"
        tied_sum = (
            f"sum({name}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        )
        total_exprs[f"{name}_below"] = f"sum({name}) OVER ({window}) - {tied_sum}"
        total_exprs[f"{name}_upto"] = f"sum({name}) OVER ({window})"
        total_exprs[f"{name}_total"] = f"max(_all_{name}) OVER ({window})"
    return (
        combined.repartition(*group_by, SLICE_COLUMN)
        .select("*", *named_columns(**total_exprs))
        .filter("_is_data")
        .drop(SLICE_COLUMN, "_is_data", *(f"_all_{name}" for name in value_exprs))
    )


def _compute_slice_offsets(
    df: DataFrame, partition_key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    group_window = f"PARTITION BY {', '.join(partition_key)}" if partition_key else ""
    preceding_window = f"{group_window} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_totals = df.groupBy(*partition_key, SLICE_COLUMN).agg(
        *named_columns(**{f"_sum_{n}": f"sum({n})" for n in value_columns})
    )
    return slice_totals.select(
        *partition_key,
        SLICE_COLUMN,
        *named_columns(
            **{
                name: f"sum(_sum_{name}) OVER ({preceding_window})"
                for name in value_columns
            },
            **{
                f"_all_{name}": f"sum(_sum_{name}) OVER ({group_window})"
                for name in value_columns
            },
            _is_data="false",
        ),
    )


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``. The ordering must have no ties."""
    running_counts = with_running_totals(df, group_by, order_by, {"_rows": "1L"})
    columns = [name for name in df.columns if name != SLICE_COLUMN]
    return running_counts.selectExpr(
        *columns, "_rows_upto - 1 AS position", "_rows_total AS group_size"
    )


def with_shuffled_positions(
    df: DataFrame, group_by: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Apply ``with_positions`` in a pseudo-random order determined only by the seed, group and key."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *group_by, key))
    sliced = hashed.withColumn(
        SLICE_COLUMN, F.expr(f"pmod(_draw, {NUM_SHUFFLE_SLICES})")
    )
    return with_positions(sliced, group_by, ["_draw", key]).drop("_draw")
