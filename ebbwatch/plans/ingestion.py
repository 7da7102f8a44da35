"""Ingestion plans that turn raw logs and deliveries into clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.jobs import deliveries
from ebbwatch.jobs.cleaning import clean_logs
from ebbwatch.operators import cleaning, profiling
from ebbwatch.plans.inputs import SOURCES, open_data_folder, resolve_output_path
from ebbwatch.runtime import materialize, ensure_parallelism
from ebbwatch.schema import EVENT_TYPES, ORIGIN_COLUMNS
from ebbwatch.sources import csv_files, json_lines
from ebbwatch.sources.tables import write_table


def clean_event_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the two raw logs into a clean event table, and quarantine rows without a user ID."""
    data = open_data_folder(spark, data_dir)
    events, _ = clean_logs(data.logs(), resolve_output_path(spark, output))
    return events


def quarantine_keyless_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw rows that have no user ID, unmodified, with the rejection reason."""
    data = open_data_folder(spark, data_dir)
    raw_df = cleaning.union_logs(data.logs())
    return write_table(
        cleaning.keyless_rows(raw_df), resolve_output_path(spark, output)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log's raw rows by outcome: missing user ID, duplicate or kept."""
    data = open_data_folder(spark, data_dir)
    return cleaning.build_cleaning_audit(data.logs())


def profile_clean_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write user counts per subscription plan, the top 10 pages and the 20 most active users."""
    data = open_data_folder(spark, data_dir)
    events = materialize(data.events(*ORIGIN_COLUMNS, "user_id", "page", "level"))
    return write_table(
        profiling.profile_events(events, SOURCES), resolve_output_path(spark, output)
    )


def first_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first logged event and total event count."""
    data = open_data_folder(spark, data_dir)
    output_columns = [*ORIGIN_COLUMNS, "ts", "page", "level", "gender"]
    events = data.events("user_id", *output_columns)
    return profiling.get_first_event_per_user(events, SOURCES, output_columns)


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Export the clean events as CSV files, gzipped by default, and read them back."""
    data = open_data_folder(spark, data_dir)
    events = cleaning.clean_events(data.logs())
    path = resolve_output_path(spark, output)
    csv_files.write_csv(events, path, compressed)
    return csv_files.read_csv(spark, path, events.schema)


def parse_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and write the delivered JSON lines, keeping the raw text and file name of malformed ones."""
    data = open_data_folder(spark, data_dir)
    parsed_df = json_lines.parse_lines(ensure_parallelism(data.table("inbox_lines")))
    stored_df = write_table(
        parsed_df.withColumn("line", F.expr("if(parsed, NULL, line)")),
        resolve_output_path(spark, output),
    )
    return stored_df.select("line_id", "parsed", *EVENT_TYPES)


def log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the delivered lines by name, JSON type and frequency."""
    data = open_data_folder(spark, data_dir)
    return json_lines.profile_json_fields(ensure_parallelism(data.table("inbox_lines")))


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered lines into the clean event table, skipping existing events."""
    data = open_data_folder(spark, data_dir)
    table = data.event_table_in(resolve_output_path(spark, output))
    deliveries.merge_deliveries(data.table("inbox_lines"), table)
    return table.read()
