"""Approximate aggregates from bounded-size sketches, for data too large to rank or count exactly.

Distinct counts use mergeable HyperLogLog sketches. Distributions use evenly spaced quantiles,
whose error bound holds for any distribution, including those with many ties or a narrow range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ebbwatch.config import PageNames
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import epoch_day_to_date, epoch_day
from ebbwatch.operators.audience import ACTIVE_USER_WINDOWS
from ebbwatch.operators.features import is_play_expr
from ebbwatch.operators.records import feature_name_expr, unpivot_features

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
HLL_PRECISION_BITS = 14

# With k quantiles, the error in the estimated CDF is at most 0.6 / k.
NUM_FEATURE_QUANTILES = 250
NUM_SCORE_QUANTILES = 1000

_USER_SKETCH_COLUMNS = ("total_sessions", "unique_artists", "unique_songs")


def _hll_sketch_expr(value: str, condition: str = "true") -> str:
    # Hash values first because the sketch ignores empty strings.
    hashed_value = f"if({value} IS NOT NULL AND {condition}, xxhash64({value}), NULL)"
    return f"hll_sketch_agg({hashed_value}, {HLL_PRECISION_BITS})"


def build_user_sketches(events: DataFrame, pages: PageNames = PageNames()) -> DataFrame:
    """Return each user's event count and HLL sketches of their sessions, artists and songs."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named_columns(
                total_events="count(*)",
                total_sessions=_hll_sketch_expr("session_id"),
                unique_artists=_hll_sketch_expr("artist", is_play_expr(pages)),
                unique_songs=_hll_sketch_expr("song", is_play_expr(pages)),
            )
        )
    )


def merge_user_sketches(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the ``build_user_sketches`` outputs of two disjoint sets of events."""
    union_exprs = {name: f"hll_union_agg({name})" for name in _USER_SKETCH_COLUMNS}
    combined = earlier.unionByName(later)
    return combined.groupBy("user_id").agg(
        *named_columns(total_events="sum(total_events)", **union_exprs)
    )


def estimate_user_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each user's distinct counts from the output of ``build_user_sketches``."""
    estimates = {name: f"hll_sketch_estimate({name})" for name in _USER_SKETCH_COLUMNS}
    return sketches.select("user_id", "total_events", *named_columns(**estimates))


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of user IDs per date and plan."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy(*named_columns(event_date=epoch_day_to_date(epoch_day("ts"))), "level")
        .agg(*named_columns(n_events="count(*)", users=_hll_sketch_expr("user_id")))
    )


def estimate_users_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per plan over an inclusive date range from the daily sketches."""
    in_range = daily_sketches.filter(
        f"event_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    return in_range.groupBy("level").agg(
        *named_columns(users="hll_sketch_estimate(hll_union_agg(users))")
    )


def estimate_rolling_active_users(
    daily_sketches: DataFrame, windows: Sequence[int] = ACTIVE_USER_WINDOWS
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows for each date and plan."""
    estimates = {
        f"users_{days}d": f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days}))"
        for days in windows
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(windows) - 1})) AS age"
        )
        .groupBy(*named_columns(event_date="date_add(event_date, age)"), "level")
        .agg(
            *named_columns(n_events="sum(n_events) FILTER (WHERE age = 0)", **estimates)
        )
        .filter("n_events IS NOT NULL")
    )


def _quantiles_expr(value: str, num_quantiles: int) -> str:
    """Return a SQL aggregate for the approximate median of each of ``num_quantiles`` equal-frequency bins."""
    midpoints = ",".join(
        str((index + 0.5) / num_quantiles) for index in range(num_quantiles)
    )
    return f"percentile_approx({value}, CAST(split('{midpoints}', ',') AS array<double>), {10 * num_quantiles})"


def _merge_quantiles(
    summaries: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Merge each row's two quantile arrays into one row per value, with each side's probability mass and CDF.

    ``left_at`` and ``right_at`` are the probability mass at the value, and ``left_upto`` and ``right_upto``
    are the CDF. A null array gives nulls for that side.
    """
    mass_exprs = {
        f"{side}_at": f"count_if(side = {index} AND value IS NOT NULL) / max(array_size({column}))"
        for index, (side, column) in enumerate([("left", left), ("right", right)])
    }
    value_window = f"PARTITION BY {', '.join(keys)} ORDER BY value"
    return (
        summaries.selectExpr(
            "*", f"posexplode(array({left}, {right})) AS (side, side_values)"
        )
        .selectExpr("*", "explode_outer(side_values) AS value")
        .groupBy(*keys, "value")
        .agg(*named_columns(**mass_exprs))
        .selectExpr(
            "*",
            f"sum(left_at) OVER ({value_window}) AS left_upto",
            f"sum(right_at) OVER ({value_window}) AS right_upto",
        )
    )


def build_feature_summaries(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``quantiles`` of the finite values for each group and feature."""
    finite_value = finite_or_null("value")
    return (
        unpivot_features(records, keys)
        .groupBy(*keys, "input_no")
        .agg(
            *named_columns(
                n=f"count({finite_value})",
                quantiles=_quantiles_expr(finite_value, NUM_FEATURE_QUANTILES),
            )
        )
        .selectExpr(*keys, f"{feature_name_expr()} AS feature", "n", "quantiles")
    )


def estimate_drift(baseline_summary: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance from the baseline per batch and feature, to within 0.005."""
    baseline = baseline_summary.selectExpr("feature", "n AS n_old", "quantiles AS old")
    current = build_feature_summaries(batches, ["batch_id"]).withColumnsRenamed(
        {"n": "n_new", "quantiles": "new"}
    )
    keys = ["batch_id", "feature", "n_old", "n_new"]
    joined = current.join(baseline, "feature", "left").fillna(0, "n_old")
    ks_expr = "max(abs(left_upto - right_upto))"
    return (
        _merge_quantiles(joined, keys, "old", "new")
        .groupBy(*keys)
        .agg(*named_columns(ks_d=f"round({ks_expr}, 9)"))
    )


def estimate_auc(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Estimate the ROC-AUC per group to within 0.0012, in a single pass using per-class score quantiles."""
    summaries = (
        scores.filter("churn_prob IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                churners="count_if(churn = 1)",
                retained="count_if(churn = 0)",
                leaving=_quantiles_expr(
                    "if(churn = 1, churn_prob, NULL)", NUM_SCORE_QUANTILES
                ),
                staying=_quantiles_expr(
                    "if(churn = 0, churn_prob, NULL)", NUM_SCORE_QUANTILES
                ),
            )
        )
    )
    keys = [*group_keys, "churners", "retained"]
    auc_expr = "round(sum(left_at * (right_upto - right_at / 2)), 9)"
    return (
        _merge_quantiles(summaries, keys, "leaving", "staying")
        .groupBy(*keys)
        .agg(*named_columns(roc_auc=auc_expr))
    )
