"""Select the snapshot timestamp that splits history from the outcome period, and derive churn labels.

History is ``ts <= snapshot``. A user with history has churned if they have no events after the snapshot.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbwatch.functions.sql import literal, named_columns

# The first histogram pass uses buckets of about three days, so even timestamps spanning the years 1970
# to 9999 produce under a million buckets. Each later pass produces at most 1,024 buckets per target rank.
_INITIAL_SHIFT_BITS = 28
_BITS_PER_PASS = 10


class _RankLocation(NamedTuple):
    """The location of a rank in a histogram: a zero-based ``offset`` within a ``bucket`` of ``size`` events."""

    bucket: int
    offset: int
    size: int


def _build_histogram(timestamps: DataFrame, shift: int) -> list[tuple[int, int]]:
    counts = (
        timestamps.groupBy(*named_columns(bucket=f"shiftright(ts, {shift})"))
        .count()
        .toArrow()
    )
    return sorted(zip(counts["bucket"].to_pylist(), counts["count"].to_pylist()))


def _locate_rank(histogram: Sequence[tuple[int, int]], rank: int) -> _RankLocation:
    cumulative_counts = list(accumulate(size for _, size in histogram))
    index = bisect_right(cumulative_counts, rank)
    bucket, size = histogram[index]
    return _RankLocation(bucket, rank - (cumulative_counts[index] - size), size)


def compute_exact_snapshots(events: DataFrame, quantiles: Sequence[float]) -> list[int]:
    """Return exact quantiles of ``ts``, linearly interpolated and floored, or zeros if there are no events.

    Avoids sorting the events by building a timestamp histogram and refining only the buckets that
    contain a target rank. This takes at most four passes over one column.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("quantiles lie between 0 and 1")
    timestamps = events.select("ts").filter("ts IS NOT NULL")
    shift = _INITIAL_SHIFT_BITS
    histogram = _build_histogram(timestamps, shift)
    if not histogram:
        return [0] * len(quantiles)

    last_rank = sum(size for _, size in histogram) - 1
    positions = [Fraction(str(quantile)) * last_rank for quantile in quantiles]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    locations = {rank: _locate_rank(histogram, rank) for rank in ranks}
    while shift:
        buckets_are_small = (
            max(location.size for location in locations.values()) <= 2**_BITS_PER_PASS
        )
        next_shift = 0 if buckets_are_small else max(shift - _BITS_PER_PASS, 0)
        range_filters = {
            f"ts BETWEEN {literal(bucket << shift)} AND {literal(((bucket + 1) << shift) - 1)}"
            for bucket, _, _ in locations.values()
        }
        histogram = _build_histogram(
            timestamps.filter(" OR ".join(sorted(range_filters))), next_shift
        )
        for rank, location in locations.items():
            sub_buckets = [
                entry
                for entry in histogram
                if entry[0] >> (shift - next_shift) == location.bucket
            ]
            locations[rank] = _locate_rank(sub_buckets, location.offset)
        shift = next_shift

    def interpolate(position: Fraction) -> int:
        low = locations[math.floor(position)].bucket
        high = locations[math.ceil(position)].bucket
        return math.floor(low + (high - low) * (position % 1))

    return [interpolate(position) for position in positions]


def compute_exact_snapshot(events: DataFrame, quantile: float) -> int:
    """Return a single exact quantile of ``ts``; see ``compute_exact_snapshots``."""
    return compute_exact_snapshots(events, [quantile])[0]


def estimate_snapshot(
    events: DataFrame, quantile: float, rank_error: float = 0.001
) -> int:
    """Return the ``ts`` of an event whose rank is within ``rank_error`` of the quantile, in a single pass."""
    estimate = f"percentile_approx(ts, {quantile}, {math.ceil(2 / rank_error)})"
    return events.selectExpr(f"coalesce({estimate}, 0)").first()[0]


def get_latest_snapshot(events: DataFrame) -> int:
    """Return the maximum ``ts``, or 0 if there are no events."""
    return events.selectExpr("coalesce(max(ts), 0)").first()[0]


def compute_churn_labels(events: DataFrame, snapshot: int) -> DataFrame:
    """Label each user with history, and include their nearest event times on either side of the snapshot."""
    cutoff = literal(snapshot)
    return (
        events.groupBy("user_id")
        .agg(
            *named_columns(
                snapshot_ts=cutoff,
                last_seen_ts=f"max(ts) FILTER (WHERE ts <= {cutoff})",
                outcome_events=f"count_if(ts > {cutoff})",
                returned_ts=f"min(ts) FILTER (WHERE ts > {cutoff})",
            )
        )
        .filter("last_seen_ts IS NOT NULL")
        .selectExpr("*", "int(outcome_events = 0) AS churn")
    )


def find_label_revisions(
    events: DataFrame, delivered_events: DataFrame, snapshot: int
) -> DataFrame:
    """Find users labelled as churned in ``events`` who have post-snapshot activity in ``delivered_events``.

    ``cause`` is 'late_event' if such an event falls within the time range the log already covered,
    meaning the label was wrong when it was assigned. Otherwise it is 'came_back'.
    """
    churners = (
        compute_churn_labels(events, snapshot)
        .filter("churn = 1")
        .select("user_id", "last_seen_ts")
    )
    active_users = (
        delivered_events.filter(f"ts > {literal(snapshot)}")
        .groupBy("user_id")
        .agg(*named_columns(returned_ts="min(ts)", revised_at="min(delivered_at)"))
    )
    cause = f"if(returned_ts <= {literal(get_latest_snapshot(events))}, 'late_event', 'came_back')"
    return churners.join(active_users, "user_id").select(
        "*", *named_columns(cause=cause)
    )


def compute_snapshot_outcomes(
    events: DataFrame, snapshots: Mapping[int, int]
) -> DataFrame:
    """Count events, users and churners for each snapshot, keyed by ``quantile_pct``, in a single pass."""
    history_counts = {
        f"upto_{pct}": f"count_if(ts <= {literal(ts)})" for pct, ts in snapshots.items()
    }
    snapshot_structs = ", ".join(
        f"named_struct('quantile_pct', {pct}, 'snapshot_ts', {literal(ts)}, 'history', upto_{pct})"
        for pct, ts in snapshots.items()
    )
    return (
        events.groupBy("user_id")
        .agg(*named_columns(n_events="count(ts)", **history_counts))
        .filter("n_events > 0")
        .selectExpr("n_events", f"inline(array({snapshot_structs}))")
        .groupBy("quantile_pct", "snapshot_ts")
        .agg(
            *named_columns(
                history_events="sum(history)",
                outcome_events="sum(n_events - history)",
                users="count_if(history > 0)",
                churners="count_if(history = n_events)",
            )
        )
        .selectExpr("*", "try_divide(churners, users) AS churn_rate")
    )
