"""Group user activity into client sessions, gap-based sessions and subscription periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import named_columns
from ebbwatch.functions.time import count_full_periods
from ebbwatch.operators.features import IS_ERROR, is_play_expr, listen_time
from ebbwatch.operators.ordered import SLICE_COLUMN, assign_range_slices
from ebbwatch.runtime import materialize


def summarize_client_sessions(
    events: DataFrame, pages: PageNames = PageNames()
) -> DataFrame:
    """Return one row per user and session ID with its time range, activity totals, and entry and exit pages."""
    event_order = "struct(ts, item_in_session, page)"
    return (
        events.filter("ts IS NOT NULL AND session_id IS NOT NULL")
        .groupBy("user_id", "session_id")
        .agg(
            *named_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                n_events="count(*)",
                plays=f"count_if({is_play_expr(pages)})",
                listen_time=listen_time(pages),
                errors=f"count_if({IS_ERROR})",
                entry_page=f"min({event_order}).page",
                exit_page=f"max({event_order}).page",
            )
        )
    )


def build_span_fragments(
    events: DataFrame, gap_ms: int, counters: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate each user's events into ``gap_ms`` time buckets, within which a span cannot split."""
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("user_id", *named_columns(slot=count_full_periods("ts", gap_ms)))
        .agg(*named_columns(start_ts="min(ts)", end_ts="max(ts)", **counters))
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap_ms`` apart, summing the other columns.

    The input is fragments and previously merged spans, so a user has at most about one row per time bucket.
    """
    counter_columns = [
        name for name in spans.columns if name not in ("user_id", "start_ts", "end_ts")
    ]
    user_window = "PARTITION BY user_id ORDER BY start_ts"
    previous_max_end = f"max(end_ts) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*",
            f"if(start_ts - {previous_max_end} <= {gap_ms}, NULL, start_ts) AS opens_at",
        )
        .selectExpr("*", f"max(opens_at) OVER ({user_window}) AS span_start")
        .groupBy("user_id", *named_columns(start_ts="span_start"))
        .agg(
            *named_columns(
                end_ts="max(end_ts)",
                **{name: f"sum({name})" for name in counter_columns},
            )
        )
    )


def compute_subscription_periods(events: DataFrame) -> DataFrame:
    """Collapse each user's consecutive events on the same plan into periods, ordering by ``ts`` then ``level``.

    Events are range-partitioned into evenly sized slices. Runs are found within each slice and then merged
    across slice boundaries, so no task has to sort all of a user's events or periods.
    """
    runs = materialize(_find_runs_within_slices(events))
    return (
        runs.join(_compute_slice_boundaries(runs), ["user_id", SLICE_COLUMN])
        .groupBy("user_id", *named_columns(spell_no="spells_before + run_no"), "level")
        .agg(
            *named_columns(
                from_ts="min(from_ts)",
                to_ts=f"max_by(coalesce(next_ts, next_slice_ts), {SLICE_COLUMN})",
                n_events="sum(n)",
            )
        )
    )


def _find_runs_within_slices(events: DataFrame) -> DataFrame:
    """Find same-plan runs per user and slice, numbered from 1, each with the ``next_ts`` in that slice."""
    sort_keys = ["user_id", "ts", "level"]
    event_counts = (
        events.filter("ts IS NOT NULL")
        .groupBy(*sort_keys)
        .agg(*named_columns(n="count(*)"))
    )
    slice_window = f"PARTITION BY user_id, {SLICE_COLUMN} ORDER BY ts, level"
    return (
        assign_range_slices(event_counts, sort_keys)
        .selectExpr(
            "*",
            f"level IS DISTINCT FROM lag(level) OVER ({slice_window}) AS opens",
            f"lead(ts) OVER ({slice_window}) AS next_ts",
        )
        .selectExpr(
            "*",
            f"sum(int(opens)) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .groupBy("user_id", SLICE_COLUMN, "run_no", "level")
        .agg(
            *named_columns(from_ts="min(ts)", next_ts="max_by(next_ts, ts)", n="sum(n)")
        )
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return, per user and slice, the number of periods that ended before it and the next slice's start time."""
    user_window = f"PARTITION BY user_id ORDER BY {SLICE_COLUMN}"
    return (
        runs.groupBy("user_id", SLICE_COLUMN)
        .agg(
            *named_columns(
                runs="count(*)",
                first_ts="min(from_ts)",
                first_level="min_by(level, run_no)",
                last_level="max_by(level, run_no)",
            )
        )
        .selectExpr(
            "*",
            f"int(first_level <=> lag(last_level) OVER ({user_window})) AS continues",
        )
        .selectExpr(
            "user_id",
            SLICE_COLUMN,
            f"sum(runs - continues) OVER ({user_window}) - runs AS spells_before",
            f"lead(first_ts) OVER ({user_window}) AS next_slice_ts",
        )
    )
