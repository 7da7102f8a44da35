"""Plan inputs, read from a folder of raw tables or from a project folder of job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.config import SNAPSHOT_QUANTILE
from ebbwatch.jobs.cleaning import get_event_table, overwrite_events
from ebbwatch.jobs.deliveries import INBOX_SOURCE
from ebbwatch.jobs.monitoring import DriftMonitor
from ebbwatch.jobs.training import get_model_registry
from ebbwatch.models.forest import Forest
from ebbwatch.operators import cleaning
from ebbwatch.operators.preparation import Scaler
from ebbwatch.operators.snapshots import compute_exact_snapshot
from ebbwatch.runtime import materialize, new_scratch_path
from ebbwatch.sources import storage
from ebbwatch.sources.catalog import LOG_TABLES, Catalog
from ebbwatch.sources.event_table import EventTable
from ebbwatch.sources.tables import HIGH_COMPRESSION_CODEC, read_table

# Event sources, in input order.
SOURCES = (*LOG_TABLES, INBOX_SOURCE)


class DataFolder(Catalog):
    """Shared plan inputs, derived from the raw tables in a folder."""

    def events(self, *columns: str) -> DataFrame:
        """Return the given columns of the clean events, for single-pass plans."""
        return cleaning.select_clean_events(self.logs(), columns)

    def stored_events(self, *columns: str) -> DataFrame:
        """Return ``events`` as a scan of a materialized table, for multi-pass plans."""
        return materialize(self.events(*columns), codec=HIGH_COMPRESSION_CODEC)

    def events_and_snapshot(self, *columns: str) -> tuple[DataFrame, int]:
        """Return ``stored_events`` and the snapshot timestamp that splits them into history and outcome."""
        events_df = self.stored_events(*columns)
        return events_df, compute_exact_snapshot(events_df, SNAPSHOT_QUANTILE)

    def event_times(self) -> DataFrame:
        """Return each event's ``user_id`` and ``ts``, without deduplicating, for duplicate-insensitive plans."""
        return cleaning.filter_rows_with_user_id(
            cleaning.union_logs(self.logs()).select("user_id", "ts")
        )

    def baseline(self) -> DataFrame:
        """Return the labelled baseline feature table used for training and monitoring."""
        return self.table("baseline_features")

    def batches(self) -> DataFrame:
        """Return the new batches of feature records."""
        return self.table("fresh_features")

    def model_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the input and tree node tables of the stored models."""
        return self.table("model_inputs"), self.table("forest_nodes")

    def live_model(self) -> Forest:
        """Load the live model, which here is the stored model with the highest run ID."""
        return Forest.load(*self.model_tables())

    def live_scaler(self) -> Scaler:
        """Load the live model's input features and scaling parameters."""
        model_inputs_df = self.table("model_inputs")
        latest_run_id = model_inputs_df.selectExpr("max(run_id)").scalar()
        return Scaler.from_rows(
            model_inputs_df.filter(model_inputs_df.run_id == latest_run_id).collect()
        )

    def event_table_in(self, project_dir: str) -> EventTable:
        """Return a project folder's event table, initializing it from the logs if it does not exist."""
        event_table = get_event_table(self.spark, project_dir)
        if not event_table.steps():
            overwrite_events(self.logs(), event_table)
        return event_table

    def monitor_in(self, project_dir: str) -> DriftMonitor:
        """Return a project folder's drift monitor, registering the live model if the project has none."""
        registry = get_model_registry(self.spark, project_dir)
        if not registry.has_live_model():
            registry.install(self.live_model())
        return DriftMonitor(
            self.baseline(), registry, storage.join(project_dir, "drift_report")
        )


class ProjectFolder(DataFolder):
    """Reads the events, features and models written by the jobs, to avoid re-running cleaning."""

    def events(self, *columns: str) -> DataFrame:
        return get_event_table(self.spark, self.folder).read().select(*columns)

    def stored_events(self, *columns: str) -> DataFrame:
        return self.events(*columns)

    def event_times(self) -> DataFrame:
        return self.events("user_id", "ts")

    def baseline(self) -> DataFrame:
        return read_table(self.spark, storage.join(self.folder, "features"))

    def model_tables(self) -> tuple[DataFrame, DataFrame]:
        return get_model_registry(self.spark, self.folder).tables()

    def live_model(self) -> Forest:
        return get_model_registry(self.spark, self.folder).live()

    def live_scaler(self) -> Scaler:
        return self.live_model().scaler


def open_data_folder(spark: SparkSession, folder: str) -> DataFolder:
    """Return a ``ProjectFolder`` if ``folder`` contains clean events, otherwise a ``DataFolder``."""
    folder_cls = ProjectFolder if get_event_table(spark, folder).steps() else DataFolder
    return folder_cls(spark, folder)


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return str(output) if output else new_scratch_path(spark)
