"""Sessionization and inactivity alerts over a stream of raw log rows.

Both use per-user activity spans, which end after an inactivity gap. New events can extend a span or
merge two, but never split one, so each micro-batch is merged with the stored spans without rereading
old events. The stored spans are sorted, and each micro-batch filters them by time range or user with
literal predicates, so predicate pushdown skips the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import DAY_MS, MINUTE_MS, epoch_day
from ebbwatch.operators.features import is_play_expr, listen_time
from ebbwatch.operators.sessions import merge_spans, build_span_fragments
from ebbwatch.runtime import run_concurrently, materialize
from ebbwatch.sources.incremental import KeyedTable
from ebbwatch.streaming.activity import (
    select_fingerprinted_events,
    clean_timestamped_events,
)
from ebbwatch.streaming.base import StreamJob, deduplicate_stream

# Size limits for pushed-down filters. Beyond them the scan reads more data, but the result is the same.
MAX_TIME_RANGES = 16
MAX_LISTED_USERS = 200


def _build_time_range_filter(fragments_df: DataFrame, gap_ms: int) -> str:
    """Build a SQL predicate of a few time ranges covering all spans within ``gap_ms`` of any fragment."""
    daily_bounds_df = fragments_df.groupBy(F.expr(epoch_day("start_ts"))).agg(
        F.min("start_ts"), F.max("end_ts")
    )
    _, starts, ends = (
        np.array(sorted(daily_bounds_df.collect()), np.int64).reshape(-1, 3).T
    )
    if not len(starts):
        return "false"
    split_indices = (
        np.sort(np.argsort(ends[:-1] - starts[1:])[: MAX_TIME_RANGES - 1]) + 1
    )
    return " OR ".join(
        f"(end_ts >= {literal(range_starts.min() - gap_ms)} AND start_ts <= {literal(range_ends.max() + gap_ms)})"
        for range_starts, range_ends in zip(
            np.split(starts, split_indices), np.split(ends, split_indices)
        )
    )


def _upsert_changes(
    table: KeyedTable, step: int, old: DataFrame | None, new: DataFrame, **metadata
) -> None:
    if old is None:
        table.upsert(step, new, **metadata)
    else:
        table.upsert(step, new.subtract(old), replacing=old.subtract(new), **metadata)


class ListeningSessionStream(StreamJob):
    """Maintains gap-based listening sessions, including open ones, ignoring logged session IDs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        pages: PageNames = PageNames(),
    ) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_minutes * MINUTE_MS
        self.pages = pages
        self.sessions = self._keyed_table(
            "sessions", "user_id", "start_ts", order=["end_ts"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            select_fingerprinted_events(stream, ["user_id", "ts", "page", "length"])
        )

    def store(self, batch: DataFrame, step: int) -> None:
        agg_exprs = {
            "n_events": "count(*)",
            "plays": f"count_if({is_play_expr(self.pages)})",
            "listen_time": listen_time(self.pages),
        }
        fragments_df = build_span_fragments(batch, self.gap_ms, agg_exprs)
        existing_df = None
        if self.sessions.live_steps(before=step):
            fragments_df = materialize(fragments_df, self.spark)
            existing_df = self._within_reach(fragments_df, step)
            fragments_df = fragments_df.unionByName(existing_df)
        self.sessions.upsert(
            step, merge_spans(fragments_df, self.gap_ms), replacing=existing_df
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, fragments_df: DataFrame, step: int) -> DataFrame:
        """Return the stored sessions that the fragments may extend or merge."""
        time_filter = _build_time_range_filter(fragments_df, self.gap_ms)
        lower_bound_cols = named_columns(since=f"min(start_ts) - {self.gap_ms}")
        bounds_df = fragments_df.groupBy(*named_columns(reached="user_id")).agg(
            *lower_bound_cols
        )
        join_condition = F.expr("user_id = reached AND end_ts >= since")
        matched_df = self.sessions.read_some(
            step,
            lambda df: df.filter(time_filter).join(bounds_df, join_condition, "semi"),
        )
        return materialize(matched_df)


class SilenceAlertStream(StreamJob):
    """Maintains one alert per inactivity period longer than ``silent_days``, using event time only.

    The clock is the maximum event time seen so far. An alert is raised when the clock passes its
    ``alert_ts``, closed when the user returns, and retracted when a late event shows the user was active.
    """

    def __init__(self, spark: SparkSession, folder: str, silent_days: int = 7) -> None:
        super().__init__(spark, folder)
        self.gap_ms = silent_days * DAY_MS
        self.spans = self._keyed_table(
            "spans_by_user", "user_id", "start_ts", order=["user_id"]
        )
        self.endings = self._keyed_table(
            "spans_by_end", "user_id", "start_ts", order=["end_ts"]
        )
        self.alerts = self._keyed_table("alerts", "user_id", "last_seen_ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Duplicate events do not change any span, so this stream needs no deduplication state.
        return clean_timestamped_events(stream).select("user_id", "ts")

    def store(self, batch: DataFrame, step: int) -> None:
        spans_df = materialize(
            merge_spans(build_span_fragments(batch, self.gap_ms, {}), self.gap_ms),
            self.spark,
        )
        old_clock = self.spans.notes(before=step).get("clock")
        clock = max(
            old_clock or 0, spans_df.selectExpr("coalesce(max(end_ts), 0)").first()[0]
        )
        old_spans_df = old_alerts_df = None
        if old_clock is not None:
            # Alerts change for users with new events, and for those who just crossed the inactivity threshold.
            timeout_filter = f"end_ts BETWEEN {literal(old_clock - self.gap_ms)} AND {literal(clock - self.gap_ms)}"
            timed_out_df = self.endings.versions(before=step).filter(timeout_filter)
            old_spans_df = self._spans_of(
                spans_df.select("user_id").union(timed_out_df.select("user_id")), step
            )
            old_alerts_df = self._silences(old_spans_df, old_clock)
            spans_df = materialize(
                merge_spans(spans_df.unionByName(old_spans_df), self.gap_ms)
            )
        run_concurrently(
            self.spark,
            lambda: _upsert_changes(
                self.spans, step, old_spans_df, spans_df, clock=clock
            ),
            lambda: _upsert_changes(self.endings, step, old_spans_df, spans_df),
            lambda: _upsert_changes(
                self.alerts, step, old_alerts_df, self._silences(spans_df, clock)
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _spans_of(self, users: DataFrame, step: int) -> DataFrame:
        users = materialize(users.distinct())
        user_ids = [row.user_id for row in users.take(MAX_LISTED_USERS + 1)]

        def filter_by_users(spans_df: DataFrame) -> DataFrame:
            if len(user_ids) > MAX_LISTED_USERS:
                return spans_df.join(users, "user_id", "semi")
            # Parquet prunes pages on each equality predicate, but only on the min and max of a long IN list.
            return spans_df.filter(
                " OR ".join(f"user_id = {literal(user_id)}" for user_id in user_ids)
                or "false"
            )

        return materialize(self.spans.read_some(step, filter_by_users))

    def _silences(self, spans_df: DataFrame, clock: int) -> DataFrame:
        return spans_df.selectExpr(
            "user_id",
            "end_ts AS last_seen_ts",
            f"end_ts + {self.gap_ms} AS alert_ts",
            "lead(start_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS returned_ts",
        ).filter(f"coalesce(returned_ts, {literal(clock)}) > alert_ts")
