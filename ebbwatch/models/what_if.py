"""What-if (partial dependence) curves: churn risk across all users as one feature varies over its range.

A forest's prediction changes only where a feature crosses a split threshold. Each tree is therefore traversed
once per user and feature with the whole range, branching at those thresholds, rather than once per value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.config import SERVING_THRESHOLD
from ebbwatch.functions.numbers import to_double_array
from ebbwatch.functions.sql import named_columns
from ebbwatch.models.forest import Forest, standardized
from ebbwatch.models.trees import TreeArrays
from ebbwatch.runtime import create_small_dataframe

_MAX_CELLS_PER_CHUNK = 2**16


class FeatureRange(NamedTuple):
    """A grid of values from ``first`` to ``last`` inclusive, with step size ``1 / per_unit``."""

    last: int
    first: int = 0
    per_unit: int = 1

    def values(self) -> np.ndarray:
        """Return the grid values in ascending order."""
        return (
            np.arange(self.first * self.per_unit, self.last * self.per_unit + 1)
            / self.per_unit
        )


# The plausible range of each feature that can be varied.
FEATURE_RANGES = {
    "total_events": FeatureRange(3000),
    "total_sessions": FeatureRange(300),
    "active_days": FeatureRange(365, first=1),
    "tenure_days": FeatureRange(800, first=1),
    "days_since_last_activity": FeatureRange(90),
    "avg_events_per_session": FeatureRange(50),
    "total_listen_time": FeatureRange(15000),
    "unique_artists": FeatureRange(800),
    "unique_songs": FeatureRange(2000),
    "thumbs_up_count": FeatureRange(1000),
    "thumbs_down_count": FeatureRange(500),
    "add_to_playlist_count": FeatureRange(500),
    "add_friend_count": FeatureRange(200),
    "logout_count": FeatureRange(500),
    "help_page_views": FeatureRange(200),
    "error_rate": FeatureRange(1, per_unit=100),
    "is_paid": FeatureRange(1),
    "paid_ratio": FeatureRange(1, per_unit=100),
    "events_last_7d": FeatureRange(1000),
    "events_last_30d": FeatureRange(3000),
    "songs_last_30d": FeatureRange(2000),
}


class _SweepIntervals(NamedTuple):
    """A feature's intervals between split thresholds: bounds as grid indices, and one standardised value each."""

    input_no: int
    bounds: np.ndarray
    standardized: np.ndarray


def compute_what_if_curves(
    df: DataFrame,
    forest: Forest,
    feature_ranges: Mapping[str, FeatureRange] = FEATURE_RANGES,
) -> DataFrame:
    """For each feature and value, return the mean probability and predicted churner count if all users had that value."""
    intervals_by_feature = {
        feature: _build_sweep_intervals(forest, feature, feature_range)
        for feature, feature_range in feature_ranges.items()
    }
    tree_groups = forest.tree_groups
    means = np.array(forest.scaler.means)
    scales = np.array(forest.scaler.scales)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = standardized(batch["inputs"], means, scales)
            for feature, intervals in intervals_by_feature.items():
                prob_sums, churn_counts = _compute_interval_totals(
                    tree_groups, inputs, intervals
                )
                constant_cols = {
                    "feature": [feature] * len(prob_sums),
                    "users": [len(inputs)] * len(prob_sums),
                }
                yield pa.record_batch(
                    constant_cols
                    | {
                        "low": intervals.bounds[:-1],
                        "total": prob_sums,
                        "churned": churn_counts,
                    }
                )

    interval_stats_df = (
        df.select(*named_columns(inputs=to_double_array(forest.features)))
        .mapInArrow(
            aggregate_batches,
            "feature string, users long, low long, total double, churned long",
        )
        .groupBy("feature", "low")
        .agg(
            *named_columns(mean_prob="sum(total) / sum(users)", churned="sum(churned)")
        )
    )
    interval_rows = (
        {
            "feature": feature,
            "low": low,
            "high": high - 1,
            **feature_ranges[feature]._asdict(),
        }
        for feature, intervals in intervals_by_feature.items()
        for low, high in zip(intervals.bounds, intervals.bounds[1:])
    )
    schema = "feature string, low int, high int, first int, per_unit int"
    return (
        create_small_dataframe(df.sparkSession, interval_rows, schema)
        .join(interval_stats_df, ["feature", "low"], "left")
        .selectExpr("*", "explode(sequence(low, high)) AS step_no")
        .select(
            "feature",
            "step_no",
            *named_columns(value="(first * per_unit + step_no) / per_unit"),
            "mean_prob",
            *named_columns(churned_users="coalesce(churned, 0)"),
        )
    )


def _build_sweep_intervals(
    forest: Forest, feature: str, feature_range: FeatureRange
) -> _SweepIntervals:
    values = feature_range.values()
    if feature not in forest.features:
        return _SweepIntervals(-1, np.array([0, len(values)]), values[:1])
    feature_idx = forest.features.index(feature)
    scaled_values = (values - forest.scaler.means[feature_idx]) / forest.scaler.scales[
        feature_idx
    ]
    thresholds = forest.nodes.cut[
        ~forest.nodes.is_leaf & (forest.nodes.input_no == feature_idx)
    ]
    bounds = np.union1d(
        [0, len(values)], np.searchsorted(scaled_values, thresholds, side="right")
    )
    return _SweepIntervals(feature_idx, bounds, scaled_values[bounds[:-1]])


def _compute_interval_totals(
    tree_groups: Sequence[TreeArrays], inputs: np.ndarray, intervals: _SweepIntervals
) -> tuple[np.ndarray, np.ndarray]:
    """For each interval, return the sum of probabilities and the count at or above the serving threshold."""
    n_trees = sum(len(trees.roots) for trees in tree_groups)
    n_intervals = len(intervals.standardized)
    prob_sums = np.zeros(n_intervals)
    churn_counts = np.zeros(n_intervals, np.int64)
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(n_trees, n_intervals))
    for start in range(0, len(inputs), chunk_size):
        chunk = inputs[start : start + chunk_size]
        curves = (
            sum(
                trees.sweep(chunk, intervals.input_no, intervals.standardized)
                for trees in tree_groups
            )
            / n_trees
        )
        prob_sums += curves.sum(axis=0)
        churn_counts += (curves.round(9) >= SERVING_THRESHOLD).sum(axis=0)
    return prob_sums, churn_counts
