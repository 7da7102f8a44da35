"""Point-in-time features per user.

Every feature is derived from counters that are additive across partitions of the event log. Distinct
counts are made additive by counting each value only at its first occurrence. This lets the full build,
the weekly backfill, the incremental refresh and the streaming job share the same feature definitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from ebbwatch.config import PageNames
from ebbwatch.functions.numbers import divide_or_zero
from ebbwatch.functions.sql import literal, literal_list, named_columns
from ebbwatch.functions.time import DAY_MS, epoch_day, elapsed_days
from ebbwatch.runtime import EVENTS_PER_TASK
from ebbwatch.schema import FEATURES

# Event columns required to compute the features.
FEATURE_INPUT_COLUMNS = (
    "user_id",
    "ts",
    "session_id",
    "page",
    "level",
    "status",
    "song",
    "artist",
    "length",
)

# Redirects and null statuses also count as errors.
IS_ERROR = "status IS DISTINCT FROM 200"
IS_PAID = "level = 'paid'"

DISTINCT_COUNT_FEATURES = (
    "total_sessions",
    "active_days",
    "unique_artists",
    "unique_songs",
)
DISTINCT_VALUE_KEY = ("user_id", "_kind", "_number", "_text")

# Skew threshold: users with more events than this are spread across multiple tasks.
BUSY_USER_EVENTS = 100_000


class TrailingWindow(NamedTuple):
    """A window over the last ``days`` * 24 hours, inclusive of both bounds, optionally limited to plays."""

    days: int
    plays_only: bool = False

    @property
    def span_ms(self) -> int:
        """The window duration in milliseconds."""
        return self.days * DAY_MS

    def admits(self, pages: PageNames) -> str:
        """Return the SQL predicate for events that count toward this window, excluding the time bounds."""
        return is_play_expr(pages) if self.plays_only else "true"


TRAILING_WINDOWS = {
    "events_last_7d": TrailingWindow(7),
    "events_last_30d": TrailingWindow(30),
    "songs_last_30d": TrailingWindow(30, plays_only=True),
}
LONGEST_WINDOW_MS = max(window.span_ms for window in TRAILING_WINDOWS.values())

# Features that stay constant while a user is inactive.
CUMULATIVE_FEATURES = tuple(
    name
    for name in FEATURES
    if name not in ("days_since_last_activity", *TRAILING_WINDOWS)
)


def is_play_expr(pages: PageNames) -> str:
    """Return a SQL predicate that matches track play events."""
    return f"page = {literal(pages.play)}"


def listen_time(pages: PageNames) -> str:
    """Return a SQL aggregate for total play duration, or 0 if there are no plays."""
    return f"coalesce(sum(length) FILTER (WHERE {is_play_expr(pages)}), 0D)"


def event_aggregates(pages: PageNames) -> dict[str, str]:
    """Return the additive SQL aggregates over events. All-null rows do not affect the results."""
    return {
        "total_events": "count(ts)",
        "total_songs": f"count(song) FILTER (WHERE {is_play_expr(pages)})",
        "total_listen_time": listen_time(pages),
        "timed_plays": f"count(length) FILTER (WHERE {is_play_expr(pages)})",
        "thumbs_up_count": f"count_if(page = {literal(pages.thumbs_up)})",
        "thumbs_down_count": f"count_if(page = {literal(pages.thumbs_down)})",
        "add_to_playlist_count": f"count_if(page = {literal(pages.add_to_playlist)})",
        "add_friend_count": f"count_if(page = {literal(pages.add_friend)})",
        "logout_count": f"count_if(page = {literal(pages.logout)})",
        "help_page_views": f"count_if(page = {literal(pages.help)})",
        "errors": f"count(ts) FILTER (WHERE {IS_ERROR})",
        "paid_events": f"count_if({IS_PAID})",
    }


def aggregate_events(
    events: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group events by ``keys`` and compute ``first_ts``, ``last_ts`` and the given aggregates."""
    return events.groupBy(*keys).agg(
        *named_columns(first_ts="min(ts)", last_ts="max(ts)", **agg_exprs)
    )


def add_tallies(tallies: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Merge partial aggregates of disjoint sets of events into one row per key."""
    ts_agg_funcs = {"first_ts": "min", "last_ts": "max"}
    merge_exprs = {
        name: f"{ts_agg_funcs.get(name, 'sum')}({name})"
        for name in tallies.columns
        if name not in keys
    }
    return tallies.groupBy(*keys).agg(*named_columns(**merge_exprs))


def extract_countable_values(events: DataFrame, pages: PageNames) -> DataFrame:
    """Unpivot each event's session, day, artist and song into rows of ``DISTINCT_VALUE_KEY`` and ``ts``.

    ``_kind`` is the index into ``DISTINCT_COUNT_FEATURES``; the value is stored in ``_number`` or ``_text``.
    """
    return _unpivot_values(_select_value_columns(events, pages))


def _select_value_columns(
    events: DataFrame, pages: PageNames, ts_expr: str = "ts"
) -> DataFrame:
    play_exprs = {
        name: f"if({is_play_expr(pages)}, {name}, NULL)" for name in ("artist", "song")
    }
    return events.select(
        *named_columns(ts=ts_expr, day=epoch_day("ts")),
        "session_id",
        "user_id",
        *named_columns(**play_exprs),
    )


def _unpivot_values(columns: DataFrame) -> DataFrame:
    stack_expr = """stack(4,
        0, session_id, string(NULL),
        1, day, string(NULL),
        2, bigint(NULL), artist,
        3, bigint(NULL), song
    ) AS (_kind, _number, _text)"""
    unpivoted = columns.selectExpr("user_id", "ts", stack_expr)
    return unpivoted.filter("_number IS NOT NULL OR _text IS NOT NULL")


def get_distinct_values(
    events: DataFrame, pages: PageNames, ts_expr: str = "ts"
) -> DataFrame:
    """Return each user's distinct sessions, days, artists and songs, with the ``ts`` of first occurrence.

    Most users' events are shuffled once, by user, into partitions of bounded size and then unpivoted.
    Skewed users are shuffled by user and value instead, which spreads them across all tasks.
    Pages and unplayed tracks are excluded from both shuffles. If a coarser first-occurrence timestamp
    is sufficient, pass it as the SQL expression ``ts_expr``, since milliseconds compress poorly.
    ``events`` is read multiple times, so it should be a plain scan.
    """

    def get_first_occurrences(df: DataFrame) -> DataFrame:
        return (
            _unpivot_values(df)
            .groupBy(*DISTINCT_VALUE_KEY)
            .agg(*named_columns(ts="min(ts)"))
        )

    skew_key = named_columns(
        busy_user=f"if(count > {BUSY_USER_EVENTS}, xxhash64(user_id), NULL)"
    )
    event_counts = dict(
        events.groupBy("user_id").count().groupBy(*skew_key).sum("count").collect()
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(event_counts.pop(None, 0) / EVENTS_PER_TASK)
    )
    projected = _select_value_columns(events, pages, ts_expr)
    if not event_counts:
        return get_first_occurrences(projected.repartition(num_partitions, "user_id"))
    is_skewed = f"xxhash64(user_id) IN ({literal_list(event_counts)})"
    non_skewed = projected.filter(f"NOT {is_skewed}").repartition(
        num_partitions, "user_id"
    )
    return get_first_occurrences(non_skewed).union(
        get_first_occurrences(projected.filter(is_skewed))
    )


def distinct_count_aggregates() -> dict[str, str]:
    """Return SQL aggregates that compute the four distinct counts from ``get_distinct_values`` output."""
    return {
        name: f"count_if(_kind = {kind})"
        for kind, name in enumerate(DISTINCT_COUNT_FEATURES)
    }


def with_distinct_counts(
    tallies: DataFrame, distinct_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``distinct_values`` per group and join the counts onto the aggregates in ``tallies``."""
    counts = distinct_values.groupBy(*keys).agg(
        *named_columns(**distinct_count_aggregates())
    )
    # Aggregation leaves both sides partitioned by the join keys, so the sort-merge join needs no shuffle.
    return tallies.join(counts.hint("merge"), list(keys), "left").fillna(
        0, DISTINCT_COUNT_FEATURES
    )


def trailing_count_aggregates(
    pages: PageNames, snapshot_expr: str = "snapshot_ts"
) -> dict[str, str]:
    """Return SQL aggregates that count the events in each trailing window ending at ``snapshot_expr``."""
    return {
        name: f"count_if(ts BETWEEN {snapshot_expr} - {window.span_ms} AND {snapshot_expr} AND {window.admits(pages)})"
        for name, window in TRAILING_WINDOWS.items()
    }


def build_feature_columns(names: Iterable[str] = FEATURES) -> list[Column]:
    """Build the requested feature columns from a user's counters and ``snapshot_ts``."""
    derived_exprs = {
        "tenure_days": elapsed_days("first_ts", "last_ts"),
        "days_since_last_activity": elapsed_days("last_ts", "snapshot_ts"),
        "avg_events_per_session": divide_or_zero("total_events", "total_sessions"),
        "avg_song_length": divide_or_zero("total_listen_time", "timed_plays"),
        "error_rate": divide_or_zero("errors", "total_events"),
        "is_paid": "int(paid_events > 0)",
        "paid_ratio": divide_or_zero("paid_events", "total_events"),
    }
    return named_columns(**{name: derived_exprs.get(name, name) for name in names})


def compute_features_at_snapshots(
    events: DataFrame,
    snapshots: Sequence[int],
    pages: PageNames = PageNames(),
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute features per user and snapshot, using only events at or before that snapshot.

    Intended for a small number of snapshots, which share the scans and the distinct-value shuffle.
    ``extra`` maps column names to additional SQL aggregates over the same events.
    """
    extra = extra or {}
    keys = ["snapshot_ts", "user_id"]
    history = events.filter(f"ts <= {literal(max(snapshots))}")

    def explode_snapshots(df: DataFrame) -> DataFrame:
        explode_expr = (
            f"explode(array({literal_list(sorted(set(snapshots)))})) AS snapshot_ts"
        )
        return df.selectExpr("*", explode_expr).filter("ts <= snapshot_ts")

    agg_exprs = {**event_aggregates(pages), **trailing_count_aggregates(pages), **extra}
    next_snapshot_cases = " ".join(
        f"WHEN ts <= {cutoff} THEN {cutoff}"
        for cutoff in map(literal, sorted(set(snapshots)))
    )
    distinct_values = get_distinct_values(
        history, pages, f"CASE {next_snapshot_cases} END"
    )
    totals = with_distinct_counts(
        aggregate_events(explode_snapshots(history), keys, agg_exprs),
        explode_snapshots(distinct_values),
        keys,
    )
    return totals.select(*keys, *build_feature_columns(), *extra)


def with_labels(users: DataFrame, events: DataFrame, snapshot: int) -> DataFrame:
    """Add the ``churn`` label: 1 if the user has no events after the snapshot, otherwise 0."""
    retained_users = (
        events.filter(f"ts > {literal(snapshot)}").select("user_id").distinct()
    )
    return users.join(
        retained_users.selectExpr("user_id", "0 AS churn"), "user_id", "left"
    ).fillna(1, "churn")


def build_labelled_features(
    events: DataFrame, snapshot: int, pages: PageNames = PageNames()
) -> DataFrame:
    """Build the feature table with ``user_id``, the features as of the snapshot and ``churn``."""
    return with_labels(
        compute_features_at_snapshots(events, [snapshot], pages).drop("snapshot_ts"),
        events,
        snapshot,
    )
