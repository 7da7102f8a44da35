"""Profile the features of a labelled table and identify uninformative or redundant ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.functions.numbers import round_to_nine_decimals
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.operators.evaluation import roc_auc
from ebbwatch.operators.ordered import TIE_SALT_BUCKETS, with_running_totals
from ebbwatch.operators.records import feature_name_expr, unpivot_features, value_counts
from ebbwatch.schema import FEATURES


def _quantile_expr(quantile: float) -> str:
    """Return a SQL aggregate that interpolates an exact quantile from value counts with running totals."""
    position = f"({literal(quantile)} * (users_total - 1))"

    def value_at_rank(rank: str) -> str:
        return f"min(value) FILTER (WHERE users_upto > {rank})"

    low = value_at_rank(f"floor{position}")
    high = value_at_rank(f"ceil{position}")
    return f"{low} + ({high} - {low}) * max({position} % 1)"


def profile_by_label(records: DataFrame) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each feature and churn label."""
    group_keys = ["input_no", "churn"]
    cumulative_counts = with_running_totals(
        value_counts(records, ["churn"]),
        group_keys,
        ["value"],
        {"users": "n", "mass": "value * n"},
    )
    is_constant = "count(*) = 1"
    sum_of_squares = "sum(n * pow(value - mass_total / users_total, 2))"
    return (
        cumulative_counts.groupBy(*group_keys)
        .agg(
            *named_columns(
                users="sum(n)",
                distinct_values="count(*)",
                zero_share="sum(if(value = 0, n, 0)) / sum(n)",
                mean=f"if({is_constant}, min(value), sum(mass) / sum(n))",
                std=f"if({is_constant}, 0D, sqrt({sum_of_squares} / sum(n)))",
                min_value="min(value)",
                p25=_quantile_expr(0.25),
                p50=_quantile_expr(0.5),
                p75=_quantile_expr(0.75),
                max_value="max(value)",
            )
        )
        .select(*named_columns(feature=feature_name_expr()), "*")
        .drop("input_no")
    )


def compute_single_feature_auc(records: DataFrame) -> DataFrame:
    """Compute the ROC-AUC of each feature used as a score, and rank features by distance from 0.5."""
    scores = unpivot_features(records, ["churn"]).withColumnRenamed(
        "value", "churn_prob"
    )
    rank_expr = f"row_number() OVER (ORDER BY {round_to_nine_decimals('strength')} DESC, feature)"
    return (
        roc_auc(scores, ["input_no"])
        .selectExpr(
            f"{feature_name_expr()} AS feature",
            "roc_auc",
            "greatest(roc_auc, 1 - roc_auc) AS strength",
        )
        .selectExpr("*", f"{rank_expr} AS place")
    )


def _centre_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one array per user: the mean-centred column values followed by their mean-centred ranks."""
    salted = records.selectExpr("*", f"pmod(hash(user_id), {TIE_SALT_BUCKETS}) AS salt")
    counts = value_counts(salted, ["salt"], columns)
    is_constant = "users_upto - users_below = users_total"
    centred = with_running_totals(
        counts, ["input_no"], ["value"], {"users": "n", "mass": "value * n"}
    ).selectExpr(
        "input_no",
        "value",
        "salt",
        f"if({is_constant}, 0D, value - mass_total / users_total) AS linear",
        "(users_below + users_upto - users_total) / 2 AS ranked",
    )
    # Force a sort-merge join: Spark's size estimates ignore the unpivot's fan-out, so a broadcast is unsafe.
    return (
        unpivot_features(salted, ["user_id", "salt"], columns)
        .join(centred.hint("merge"), ["input_no", "value", "salt"])
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            *named_columns(
                entries="sort_array(collect_list(struct(input_no, linear, ranked)))"
            )
        )
        .selectExpr("concat(entries.linear, entries.ranked) AS cells")
    )


def _compute_partial_gram_matrices(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums of the value and rank Gram matrices, one row per column pair."""
    gram_matrices = np.zeros((2, num_columns, num_columns))
    for batch in batches:
        values = (
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, 2, num_columns)
        )
        gram_matrices += values.transpose(1, 2, 0) @ values.transpose(1, 0, 2)
    a, b = np.triu_indices(num_columns, k=1)
    partial_sums = {"a": a, "b": b}
    for kind, gram in zip(("linear", "ranked"), gram_matrices):
        partial_sums |= {
            f"{kind}_ab": gram[a, b],
            f"{kind}_aa": gram[a, a],
            f"{kind}_bb": gram[b, b],
        }
    yield pa.record_batch(partial_sums)


def compute_correlations(
    records: DataFrame, columns: Sequence[str] = (*FEATURES, "churn")
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations. Expects one record per user.

    Tied values get their average rank. Both correlations are null if either column is constant.
    """
    columns = sorted(columns)
    sum_fields = [
        f"{kind}_{suffix} double"
        for kind in ("linear", "ranked")
        for suffix in ("ab", "aa", "bb")
    ]

    def correlation_expr(kind: str) -> str:
        norm = f"sqrt(sum({kind}_aa)) * sqrt(sum({kind}_bb))"
        return (
            f"if({norm} > 0, greatest(-1D, least(1D, sum({kind}_ab) / ({norm}))), NULL)"
        )

    return (
        _centre_records(records, columns)
        .mapInArrow(
            lambda batches: _compute_partial_gram_matrices(batches, len(columns)),
            f"a bigint, b bigint, {', '.join(sum_fields)}",
        )
        .groupBy(
            *named_columns(
                column_a=feature_name_expr(columns, "a"),
                column_b=feature_name_expr(columns, "b"),
            )
        )
        .agg(
            *named_columns(
                pearson=correlation_expr("linear"), spearman=correlation_expr("ranked")
            )
        )
    )
