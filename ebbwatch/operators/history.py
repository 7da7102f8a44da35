"""Historical features at many points in time, without rescanning the event log for each one.

Events are pre-aggregated per user and week or hour. Window functions then run over those aggregates,
so the number of rows per user is bounded by the time range rather than by the user's event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import literal, literal_list, named_columns
from ebbwatch.functions.time import (
    HOUR_MS,
    WEEK_MS,
    epoch_day_to_date,
    epoch_day,
    epoch_week,
    week_start,
    count_full_periods,
)
from ebbwatch.operators import features
from ebbwatch.operators.features import DISTINCT_COUNT_FEATURES, TRAILING_WINDOWS
from ebbwatch.runtime import materialize

# Number of salt buckets per (user, hour) join key, to mitigate skew.
HOUR_SALT_BUCKETS = 8

_USER_WEEK_WINDOW = "PARTITION BY user_id ORDER BY week"
_USER_HOUR_WINDOW = "PARTITION BY user_id ORDER BY hour"


def _week_end_expr(week: str) -> str:
    return f"({week_start(f'{week} + 1')} - 1)"


def compute_weekly_features(
    events: DataFrame, pages: PageNames = PageNames()
) -> DataFrame:
    """Compute the labelled feature table as of the last millisecond of every week that has events.

    Each user has one row per snapshot from their first event onward. ``churn`` is null at the final
    snapshot because there is no later data to derive it from.
    """
    keys = ["user_id", "week"]
    week_column = named_columns(week=epoch_week("ts"))
    events_with_week = events.filter("ts IS NOT NULL").select("*", *week_column)
    weeks = sorted(
        row.week for row in events_with_week.select("week").distinct().collect()
    )

    event_aggs = features.event_aggregates(pages)
    partial_aggs, trailing_exprs = _weekly_trailing_count_exprs(pages)
    cumulative_columns = [*event_aggs, *DISTINCT_COUNT_FEATURES]
    active_weeks = features.with_distinct_counts(
        features.aggregate_events(events_with_week, keys, event_aggs | partial_aggs),
        features.get_distinct_values(events_with_week, pages).select("*", *week_column),
        keys,
    )
    cumulative_window = f"{_USER_WEEK_WINDOW} ROWS UNBOUNDED PRECEDING"
    totals = _fill_inactive_weeks(
        active_weeks, weeks, [*cumulative_columns, *partial_aggs]
    ).select(
        "user_id",
        "last_ts",
        *named_columns(
            snapshot_ts=_week_end_expr("week"),
            churn=f"if(week < {literal(max(weeks, default=0))}, int(next_week IS NULL), NULL)",
            first_ts=f"min(first_ts) OVER ({cumulative_window})",
            **{
                name: f"sum({name}) OVER ({cumulative_window})"
                for name in cumulative_columns
            },
            **trailing_exprs,
        ),
    )
    return totals.select(
        "snapshot_ts", "user_id", *features.build_feature_columns(), "churn"
    )


def compute_weekly_features_at_snapshots(
    events: DataFrame, snapshots: Sequence[int], pages: PageNames = PageNames()
) -> DataFrame:
    """Compute ``compute_weekly_features`` rows for a few snapshots, reading only user and time from later events."""
    in_requested_weeks = " OR ".join(
        f"ts BETWEEN {literal(end - WEEK_MS + 1)} AND {literal(end)}"
        for end in snapshots
    )
    week_ends = (
        events.filter(in_requested_weeks)
        .selectExpr(_week_end_expr(epoch_week("ts")))
        .distinct()
    )
    if missing := sorted(set(snapshots) - {row[0] for row in week_ends.collect()}):
        raise ValueError(f"no week with events ends at {missing}")

    later_events = events.filter(f"ts > {literal(min(snapshots))}")
    last_seen = materialize(
        later_events.groupBy("user_id").agg(*named_columns(last_seen="max(ts)"))
    )
    max_event_ts = last_seen.selectExpr("max(last_seen)").scalar()
    churn = F.when(
        F.col("snapshot_ts") < max_event_ts,
        F.expr("int(last_seen > snapshot_ts IS NOT TRUE)"),
    )
    user_features = features.compute_features_at_snapshots(events, snapshots, pages)
    return user_features.join(last_seen, "user_id", "left").select(
        *user_features.columns, churn.alias("churn")
    )


def _weekly_trailing_count_exprs(
    pages: PageNames,
) -> tuple[dict[str, str], dict[str, str]]:
    """Return partial aggregates per user and week, and window expressions that derive trailing counts from them.

    A trailing count is the sum over consecutive full weeks, minus the earliest week's events before the window start.
    """
    partial_aggs, trailing_exprs = {}, {}
    for name, window in TRAILING_WINDOWS.items():
        lookback_weeks, remainder_ms = divmod(window.span_ms, WEEK_MS)
        partial_aggs[f"week_{name}"] = f"count_if({window.admits(pages)})"
        partial_aggs[f"head_{name}"] = (
            f"count_if({window.admits(pages)} AND ts < {_week_end_expr('week')} - {remainder_ms})"
        )
        full_weeks_sum = f"sum(week_{name}) OVER ({_USER_WEEK_WINDOW} RANGE {lookback_weeks} PRECEDING)"
        overcount = f"sum(head_{name}) OVER ({_USER_WEEK_WINDOW} RANGE BETWEEN {lookback_weeks} PRECEDING AND {lookback_weeks} PRECEDING)"
        trailing_exprs[name] = f"{full_weeks_sum} - coalesce({overcount}, 0)"
    return partial_aggs, trailing_exprs


def _fill_inactive_weeks(
    active_weeks: DataFrame, weeks: Sequence[int], counter_columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each active week over ``weeks`` until the user's ``next_week``, with zero counters in added rows."""
    covered_weeks_expr = f"""filter(CAST(array({literal_list(weeks)}) AS array<bigint>),
        other -> other >= active_week AND (next_week IS NULL OR other < next_week))"""
    counter_exprs = [
        f"if(week = active_week, {name}, 0) AS {name}" for name in counter_columns
    ]
    return (
        active_weeks.selectExpr(
            "*", f"lead(week) OVER ({_USER_WEEK_WINDOW}) AS next_week"
        )
        .withColumnRenamed("week", "active_week")
        .selectExpr("*", f"explode_outer({covered_weeks_expr}) AS week")
        .selectExpr(
            "user_id", "week", "next_week", "first_ts", "last_ts", *counter_exprs
        )
    )


def compute_daily_trailing_counts(
    events: DataFrame, pages: PageNames = PageNames()
) -> DataFrame:
    """Compute each user's trailing counts as of their last event on each active day.

    Windows are summed from hourly counts. Individual events are used only to subtract those that fall
    in a window's first hour but before its start. Most windows need no such correction.
    """
    events_with_hour = events.filter("ts IS NOT NULL").select(
        "*", *named_columns(hour=count_full_periods("ts", HOUR_MS))
    )
    whole_hour_counts = materialize(_compute_whole_hour_counts(events_with_hour, pages))
    return (
        whole_hour_counts.drop("overcounted")
        .unionByName(
            _compute_overcount_corrections(events_with_hour, whole_hour_counts, pages)
        )
        .groupBy(
            "user_id",
            *named_columns(event_date=epoch_day_to_date(epoch_day("anchor_ts"))),
            "anchor_ts",
        )
        .agg(*named_columns(**{name: f"sum({name})" for name in TRAILING_WINDOWS}))
    )


def _compute_whole_hour_counts(
    events_with_hour: DataFrame, pages: PageNames
) -> DataFrame:
    """Sum the counts of all hours that overlap each window, per user and active day.

    ``overcounted`` lists the durations of the windows whose first hour has an event before the window start.
    """
    hourly_aggs = {}
    rolling_sums = {}
    overcount_checks = {}
    for name, window in TRAILING_WINDOWS.items():
        span = literal(window.span_ms)
        frame = f"{_USER_HOUR_WINDOW} RANGE {window.span_ms // HOUR_MS} PRECEDING"
        hourly_aggs[name] = f"count_if({window.admits(pages)})"
        rolling_sums[name] = f"sum({name}) OVER ({frame})"
        overcount_checks[span] = (
            f"if(min(first_ts) OVER ({frame}) < last_ts - {span}, {span}, NULL)"
        )
    return (
        features.aggregate_events(events_with_hour, ["user_id", "hour"], hourly_aggs)
        .select(
            "user_id",
            *named_columns(
                anchor_ts="last_ts",
                next_day=epoch_day(f"lead(last_ts) OVER ({_USER_HOUR_WINDOW})"),
                overcounted=f"array_compact(array({', '.join(overcount_checks.values())}))",
                **rolling_sums,
            ),
        )
        .filter(f"next_day IS DISTINCT FROM {epoch_day('anchor_ts')}")
        .drop("next_day")
    )


def _compute_overcount_corrections(
    events_with_hour: DataFrame, whole_hour_counts: DataFrame, pages: PageNames
) -> DataFrame:
    """Return corrections that subtract 1 for each event overcounted by ``_compute_whole_hour_counts``.

    Events are pre-aggregated per millisecond and page, so a burst of identical events is one row in the join.
    """
    overcounted_windows = materialize(
        whole_hour_counts.selectExpr(
            "user_id", "anchor_ts", "explode(overcounted) AS span_ms"
        )
    )
    salted_window_starts = overcounted_windows.selectExpr(
        "*",
        f"{count_full_periods('anchor_ts - span_ms', HOUR_MS)} AS hour",
        f"explode(sequence(0, {HOUR_SALT_BUCKETS - 1})) AS salt",
    )
    correction_exprs = {
        name: f"if(span_ms = {window.span_ms} AND {window.admits(pages)}, -n, 0L)"
        for name, window in TRAILING_WINDOWS.items()
    }
    return (
        events_with_hour.groupBy("user_id", "hour", "ts", "page")
        .agg(*named_columns(n="count(*)"))
        .selectExpr("*", f"pmod(hash(ts), {HOUR_SALT_BUCKETS}) AS salt")
        .join(salted_window_starts, ["user_id", "hour", "salt"])
        .filter("ts < anchor_ts - span_ms")
        .select("user_id", "anchor_ts", *named_columns(**correction_exprs))
    )
