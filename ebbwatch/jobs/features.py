"""Jobs that build the feature table from clean events: full build, weekly backfill and incremental refresh."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import SNAPSHOT_QUANTILE, PageNames
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import event_date, to_milliseconds
from ebbwatch.jobs.deliveries import INBOX_SOURCE
from ebbwatch.operators import features, history, snapshots
from ebbwatch.operators.features import (
    LONGEST_WINDOW_MS,
    TRAILING_WINDOWS,
    DISTINCT_VALUE_KEY,
)
from ebbwatch.operators.novelty import anti_join_by_fingerprint
from ebbwatch.operators.records import count_users_per_label
from ebbwatch.runtime import run_concurrently, materialize
from ebbwatch.sources import storage
from ebbwatch.sources.event_table import EVENT_DATE, EventTable
from ebbwatch.sources.incremental import STEP_COLUMN, MergedTable, StepTable
from ebbwatch.sources.tables import overwrite_partitions, write_table

log = logging.getLogger(__name__)


class FeatureReport(NamedTuple):
    """Snapshot time in epoch milliseconds and user count per label."""

    snapshot_ts: int
    users_per_label: dict[int | None, int]


def build_features(
    events: DataFrame,
    path: str,
    *,
    quantile: float = SNAPSHOT_QUANTILE,
    snapshot_ts: int | None = None,
    time_unit: str = "ms",
    pages: PageNames = PageNames(),
) -> tuple[DataFrame, FeatureReport]:
    """Overwrite the labelled feature table at ``path`` and return the stored table and a report.

    ``snapshot_ts`` is in epoch milliseconds and defaults to the exact ``quantile`` of the event times.
    ``time_unit`` is the unit of the input ``ts`` column.
    """
    events = events.withColumn("ts", F.expr(to_milliseconds("ts", time_unit)))
    if snapshot_ts is None:
        snapshot_ts = snapshots.compute_exact_snapshot(events, quantile)
    feature_table = write_table(
        features.build_labelled_features(events, snapshot_ts, pages), path
    )
    report = FeatureReport(snapshot_ts, count_users_per_label(feature_table))
    storage.write_text(
        events.sparkSession,
        storage.join(path, "_report.json"),
        json.dumps(report._asdict()),
    )
    log.info("built the features in %s: %s", path, report)
    return feature_table, report


def build_labelled_and_current_features(
    events: DataFrame,
    quantile: float = SNAPSHOT_QUANTILE,
    pages: PageNames = PageNames(),
) -> tuple[DataFrame, DataFrame]:
    """Return labelled features at the quantile snapshot, and all users' features as of the latest event.

    Both are computed in a single pass. The second DataFrame also has ``snapshot_ts`` and an
    ``in_training`` flag for users that appear in the first.
    """
    training_ts, latest_ts = run_concurrently(
        events.sparkSession,
        lambda: snapshots.compute_exact_snapshot(events, quantile),
        lambda: snapshots.get_latest_snapshot(events),
    )
    cutoff = literal(training_ts)
    extra_aggregates = {
        "in_training": f"min(ts) <= {cutoff}",
        "churn": f"int(max(ts) <= {cutoff})",
    }
    all_features = materialize(
        features.compute_features_at_snapshots(
            events, [training_ts, latest_ts], pages, extra_aggregates
        )
    )
    training_features, current_features = (
        all_features.filter(all_features.snapshot_ts == ts)
        for ts in (training_ts, latest_ts)
    )
    labelled_features = training_features.drop("snapshot_ts", *extra_aggregates).join(
        current_features.select("user_id", "churn"), "user_id"
    )
    return labelled_features, current_features.drop("churn")


def backfill_features(
    events: DataFrame,
    path: str,
    only_snapshots: Sequence[int] | None = None,
    pages: PageNames = PageNames(),
) -> DataFrame:
    """Write weekly features partitioned by ``snapshot_ts``, overwriting only the recomputed partitions."""
    if only_snapshots:
        weekly_features = history.compute_weekly_features_at_snapshots(
            events, only_snapshots, pages
        )
    else:
        weekly_features = history.compute_weekly_features(events, pages)
    return overwrite_partitions(
        weekly_features.hint("rebalance", "snapshot_ts"), path, by=["snapshot_ts"]
    )


def refresh_features(
    table: EventTable, path: str, pages: PageNames = PageNames()
) -> DataFrame:
    """Incrementally refresh the features at ``path`` up to the table's latest event and return them.

    Per-user counters and distinct values are stored alongside the events and updated only from merges
    since the last refresh. Older events are read only for the last 30 days, to compute the trailing
    windows. The first call, and the first after the table is rebuilt, performs a full scan.
    """
    events = table.scan().filter("ts IS NOT NULL")
    totals = _update_user_totals(table, events, pages)
    snapshot_ts = snapshots.get_latest_snapshot(
        totals.versions().selectExpr("last_ts AS ts")
    )

    window_start = literal(snapshot_ts - LONGEST_WINDOW_MS)
    trailing_counts = (
        events.filter(
            f"({EVENT_DATE} < {event_date(window_start)}) IS NOT TRUE AND ts >= {window_start}"
        )
        .groupBy("user_id")
        .agg(
            *named_columns(
                **features.trailing_count_aggregates(pages, literal(snapshot_ts))
            )
        )
    )
    current_features = (
        totals.read()
        .join(trailing_counts, "user_id", "left")
        .fillna(0, list(TRAILING_WINDOWS))
        .selectExpr("*", f"{literal(snapshot_ts)} AS snapshot_ts")
        .select(
            "user_id", "snapshot_ts", "new_events", *features.build_feature_columns()
        )
    )
    return write_table(current_features, path)


def _update_user_totals(
    table: EventTable, events: DataFrame, pages: PageNames
) -> MergedTable:
    """Upsert counts from the table's new steps into the per-user totals, applying each step exactly once."""
    totals = MergedTable(table.spark, table.annex("user_totals"), features.add_tallies)
    seen_values = StepTable(table.spark, table.annex("user_values"))
    applied_steps = totals.steps()
    latest_step = table.steps()[-1]
    if latest_step in applied_steps:
        return totals

    new_events = events.filter(f"{STEP_COLUMN} > {max(applied_steps, default=-1)}")
    new_values = features.get_distinct_values(new_events, pages).drop("ts")
    if applied_steps:
        new_values = anti_join_by_fingerprint(
            materialize(new_values), seen_values.read(applied_steps), DISTINCT_VALUE_KEY
        )
    seen_values.write(latest_step, new_values)

    aggregates = features.event_aggregates(pages) | {
        "new_events": f"count_if(source = '{INBOX_SOURCE}')"
    }
    user_deltas = features.aggregate_events(new_events, ["user_id"], aggregates)
    totals.upsert(
        latest_step,
        features.with_distinct_counts(
            user_deltas, seen_values.read([latest_step]), ["user_id"]
        ),
    )
    return totals
