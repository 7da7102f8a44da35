"""User activity metrics: rolling active users, cohort retention and reactivation rates.

Each report first aggregates the log to one row per user and day or week, so per-user window
partitions are bounded by the length of the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import (
    DAY_MS,
    epoch_day_to_date,
    epoch_day,
    epoch_week,
    week_start,
)

ACTIVE_USER_WINDOWS = (1, 7, 30)
INACTIVITY_THRESHOLDS_DAYS = (1, 3, 7, 14, 30)


def count_rolling_active_users(
    events: DataFrame, windows: Sequence[int] = ACTIVE_USER_WINDOWS
) -> DataFrame:
    """Return exact distinct user counts over trailing calendar-day windows for each date with events.

    On any date, a user is counted once, via their most recent active day. Each active day therefore
    applies only until the user's next one, so aggregated counts can be exploded instead of user rows.
    """
    max_window = max(windows)
    user_window = "PARTITION BY user_id ORDER BY day"
    daily_counts = (
        events.filter("ts IS NOT NULL")
        .groupBy("user_id", *named_columns(day=epoch_day("ts")))
        .agg(*named_columns(n_events="count(*)"))
        .selectExpr(
            "*",
            f"least(lead(day) OVER ({user_window}) - day, {max_window}) AS reach",
            f"lag(day) OVER ({user_window}) IS NULL AS is_new",
        )
        .groupBy("day", "reach")
        .agg(
            *named_columns(
                users="count(*)", events="sum(n_events)", newcomers="count_if(is_new)"
            )
        )
    )
    return (
        daily_counts.selectExpr("*", "explode(sequence(0, reach - 1)) AS age")
        .groupBy(*named_columns(event_date=epoch_day_to_date("day + age")))
        .agg(
            *named_columns(
                n_events="sum(events) FILTER (WHERE age = 0)",
                **{
                    f"users_{days}d": f"sum(users) FILTER (WHERE age < {days})"
                    for days in windows
                },
                new_users="sum(newcomers) FILTER (WHERE age = 0)",
            )
        )
        .filter("n_events IS NOT NULL")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Return the share of each weekly cohort active in each later week. Duplicate events have no effect."""
    return (
        events.filter("ts IS NOT NULL")
        .select("user_id", *named_columns(week=epoch_week("ts")))
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY user_id) AS cohort")
        .groupBy("cohort", "week")
        .agg(*named_columns(active_users="count(*)"))
        .selectExpr(
            f"{epoch_day_to_date(epoch_day(week_start('cohort')))} AS cohort_week",
            "int(week - cohort) AS weeks_since",
            "max(active_users) OVER (PARTITION BY cohort) AS cohort_users",
            "active_users",
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def compute_reactivation_rates(
    events: DataFrame,
    log_end: int,
    thresholds_days: Sequence[int] = INACTIVITY_THRESHOLDS_DAYS,
) -> DataFrame:
    """Count the inactivity gaps longer than each threshold, and how many end in a reactivation.

    A user's final gap is still open at ``log_end``. A gap longer than a day always crosses a date
    boundary, so only each day's first and last event are needed. Duplicate events have no effect.
    """
    if min(thresholds_days) < 1:
        raise ValueError("silences are measured from one day up")
    inactivity_gaps = (
        events.filter("ts IS NOT NULL")
        .groupBy("user_id", *named_columns(day=epoch_day("ts")))
        .agg(*named_columns(first_ts="min(ts)", last_ts="max(ts)"))
        .selectExpr(
            "*",
            "lead(first_ts) OVER (PARTITION BY user_id ORDER BY day) AS returned_ts",
        )
        .selectExpr(
            "*", f"coalesce(returned_ts, {literal(log_end)}) - last_ts AS silent_ms"
        )
    )
    user_aggregates, summary_structs = {}, []
    for days in thresholds_days:
        threshold_filter = f"FILTER (WHERE silent_ms > {literal(days * DAY_MS)})"
        user_aggregates[f"silences_{days}"] = f"count(*) {threshold_filter}"
        user_aggregates[f"returned_{days}"] = f"count(returned_ts) {threshold_filter}"
        summary_structs.append(f"""named_struct(
            'silent_days', {days},
            'silences', coalesce(sum(silences_{days}), 0),
            'users', count_if(silences_{days} > 0),
            'returned', coalesce(sum(returned_{days}), 0))""")
    return (
        inactivity_gaps.groupBy("user_id")
        .agg(*named_columns(**user_aggregates))
        .selectExpr(f"array({', '.join(summary_structs)}) AS totals")
        .selectExpr("inline(totals)")
        .selectExpr("*", "try_divide(returned, silences) AS return_rate")
    )
