"""Job that incrementally merges newly delivered log files into the event table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.sql import content_digest, literal_list, named_columns, quoted
from ebbwatch.functions.time import event_date
from ebbwatch.operators import cleaning
from ebbwatch.operators.novelty import MAX_BROADCAST_HASHES, anti_join_by_fingerprint
from ebbwatch.runtime import run_concurrently, materialize, ensure_parallelism
from ebbwatch.sources.event_table import EVENT_DATE, LAYOUT_COLUMNS, EventTable
from ebbwatch.sources.incremental import StepTable
from ebbwatch.sources.json_lines import REJECTION_REASON, LineFormat, parse_lines
from ebbwatch.sources.logs import read_lines

INBOX_SOURCE = "inbox"

_DELIVERY_KEY = ["file_name", "delivered_at"]


class DeliveryLog:
    """Audit log of an event table's merged files and rejected lines."""

    def __init__(self, table: EventTable) -> None:
        self.table = table
        self.files = StepTable(table.spark, table.annex("merged_files"))
        self.rejects = StepTable(table.spark, table.annex("rejected_lines"))

    def finished_merges(self) -> list[int]:
        """Return the event table steps committed by merges. Log records for other steps are ignored."""
        return [step for step in self.table.steps() if step > 0]

    def merged_files(self) -> DataFrame:
        """Return the inserted, skipped and quarantined row counts for each merged file or partial file."""
        return self.files.read(self.finished_merges())

    def quarantine(self) -> DataFrame:
        """Return lines that are malformed or lack a key, with their text, file and rejection reason."""
        return self.rejects.read(self.finished_merges())

    def new_lines(self, landing_dir: str) -> DataFrame:
        """Read the lines of unmerged files in ``landing_dir``. Already merged files are not opened."""
        return read_lines(
            self.table.spark,
            landing_dir,
            self.merged_files() if self.finished_merges() else None,
        )


def merge_deliveries(
    lines: DataFrame, table: EventTable, max_broadcast: int = MAX_BROADCAST_HASHES
) -> DeliveryLog:
    """Insert events from raw JSON ``lines`` that are not yet in the table, however late they arrive.

    Existing files are never rewritten, and only the date partitions in the delivery are scanned. The new
    events are written last, which commits the merge, so an interrupted merge is safe to rerun.
    Lines are parsed with the same options as the table's original logs. A file is skipped only if the
    same lines from it were already merged, so a file delivered in parts is merged incrementally.
    """
    spark = table.spark
    delivery_log = DeliveryLog(table)
    step = table.next_step()
    lines, line_format = ensure_parallelism(lines), LineFormat(**table.read_as())
    file_digests = lines.groupBy(*_DELIVERY_KEY).agg(
        *named_columns(digest=content_digest(["line"]))
    )
    if delivery_log.finished_merges():
        file_digests = materialize(file_digests)
        already_merged = materialize(
            file_digests.join(
                delivery_log.merged_files(), [*_DELIVERY_KEY, "digest"], "left_semi"
            )
        )
        lines = (
            lines
            if already_merged.isEmpty()
            else lines.join(already_merged, _DELIVERY_KEY, "left_anti")
        )
    stored_events, parsed_lines = run_concurrently(
        spark, table.scan, lambda: materialize(_parse_lines(lines, line_format))
    )
    dates = [
        row[0] for row in parsed_lines.selectExpr(event_date("ts")).distinct().collect()
    ]
    if not dates:
        return delivery_log

    existing_events = stored_events.filter(_build_date_predicate(dates)).drop(
        *LAYOUT_COLUMNS
    )
    incoming_events = materialize(
        _deduplicate_events(parsed_lines, line_format, existing_events.schema)
    )
    event_columns = cleaning.get_event_columns(existing_events)
    new_events = materialize(
        anti_join_by_fingerprint(
            incoming_events, existing_events, event_columns, max_broadcast
        )
    )
    rejected_lines = parsed_lines.filter("reason IS NOT NULL").select(
        "line_id", *_DELIVERY_KEY, "line", "reason"
    )
    run_concurrently(
        spark,
        lambda: delivery_log.rejects.write(step, rejected_lines),
        lambda: delivery_log.files.write(
            step,
            _count_rows_per_file(parsed_lines, new_events).join(
                file_digests, _DELIVERY_KEY
            ),
        ),
    )
    table.add(step, new_events.select(*map(quoted, existing_events.columns)))
    return delivery_log


def _parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse lines into typed columns. Only rejected lines, which have a ``reason``, keep their raw text."""
    validated_lines = parse_lines(lines, line_format).selectExpr(
        "*", f"{REJECTION_REASON} AS reason"
    )
    return validated_lines.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))


def _build_date_predicate(dates: list[date | None]) -> str:
    conditions = [f"{EVENT_DATE} IS NULL"] if None in dates else []
    if non_null_dates := [day for day in dates if day is not None]:
        conditions.append(f"{EVENT_DATE} IN ({literal_list(non_null_dates)})")
    return " OR ".join(conditions)


def _deduplicate_events(
    parsed_lines: DataFrame, line_format: LineFormat, schema: StructType
) -> DataFrame:
    """Deduplicate events, recording each one's earliest ``_delivery``, and add missing ``schema`` columns."""
    events = (
        cleaning.normalize_events(parsed_lines)
        .groupBy(*map(quoted, line_format.columns))
        .agg(*named_columns(_delivery="min(struct(delivered_at, line_id, file_name))"))
        .select(
            "*", *named_columns(source=f"'{INBOX_SOURCE}'", line_no="_delivery.line_id")
        )
    )
    missing_fields = [field for field in schema if field.name not in events.columns]
    return events.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def _count_rows_per_file(parsed_lines: DataFrame, new_events: DataFrame) -> DataFrame:
    line_statuses = parsed_lines.selectExpr(
        *_DELIVERY_KEY, "if(reason IS NULL, 'accepted', 'rejected') AS fate"
    )
    return (
        line_statuses.union(
            new_events.select("_delivery.*").selectExpr(
                *_DELIVERY_KEY, "'inserted' AS fate"
            )
        )
        .groupBy(*_DELIVERY_KEY)
        .agg(
            *named_columns(
                inserted_rows="count_if(fate = 'inserted')",
                skipped_rows="count_if(fate = 'accepted') - count_if(fate = 'inserted')",
                quarantined_rows="count_if(fate = 'rejected')",
            )
        )
    )
