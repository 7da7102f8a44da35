"""Job that cleans raw logs and writes the event table."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cleaning
from ebbwatch.runtime import SMALL_SPLITS_CONF, run_concurrently, session_defaults
from ebbwatch.sources import storage
from ebbwatch.sources.event_table import EventTable, needs_clustering
from ebbwatch.sources.logs import infer_delivery_format
from ebbwatch.sources.tables import write_table

log = logging.getLogger(__name__)


class CleaningReport(NamedTuple):
    """Row counts for a cleaning run, where ``rows_read = quarantined + repeated + events``."""

    rows_read: int
    quarantined: int
    repeated: int
    events: int
    users: int


def get_event_table(spark: SparkSession, folder: str) -> EventTable:
    """Return the event table that ``clean_logs`` writes to ``folder``."""
    return EventTable(spark, storage.join(folder, "events"))


def read_cleaning_report(spark: SparkSession, folder: str) -> CleaningReport:
    """Read the report of the latest ``clean_logs`` run in ``folder``."""
    report_json = storage.read_text(
        spark, get_event_table(spark, folder).annex("report.json")
    )
    return CleaningReport(**json.loads(report_json))


def overwrite_events(
    logs: cleaning.LogsBySource,
    table: EventTable,
    read_options: Mapping[str, Any] | None = None,
) -> None:
    """Clean the logs and overwrite the table with the resulting events.

    Each task writes the events it read, unless that would produce small files. Input splits are kept
    small enough for a task to sort them by date in memory.
    """
    with session_defaults(table.spark, SMALL_SPLITS_CONF):
        should_cluster = needs_clustering(cleaning.union_logs(logs))
        table.replace(
            cleaning.clean_events(logs, by_date=not should_cluster),
            read_options,
            should_cluster,
        )


def clean_logs(
    logs: cleaning.LogsBySource, folder: str
) -> tuple[DataFrame, CleaningReport]:
    """Overwrite ``events`` and ``quarantine`` in ``folder`` and return the stored events and a report."""
    raw_df = cleaning.union_logs(logs)
    spark = raw_df.sparkSession
    table = get_event_table(spark, folder)
    _, quarantined_count, rows_read = run_concurrently(
        spark,
        lambda: overwrite_events(
            logs, table, asdict(infer_delivery_format(logs.values()))
        ),
        lambda: write_table(
            cleaning.keyless_rows(raw_df), storage.join(folder, "quarantine")
        ).count(),
        raw_df.count,
    )
    events = table.read()
    event_count, user_count = events.selectExpr(
        "count(*)", "count(DISTINCT user_id)"
    ).first()
    report = CleaningReport(
        rows_read,
        quarantined_count,
        rows_read - quarantined_count - event_count,
        event_count,
        user_count,
    )
    storage.write_text(spark, table.annex("report.json"), json.dumps(report._asdict()))
    log.info("cleaned %s into %s: %s", ", ".join(logs), folder, report)
    return events, report
