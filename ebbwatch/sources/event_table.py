"""Storage for cleaned events, partitioned by UTC date."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.time import event_date
from ebbwatch.sources import storage
from ebbwatch.sources.incremental import STEP_COLUMN, StepTable
from ebbwatch.sources.tables import get_completion_time

EVENT_DATE = "event_date"
LAYOUT_COLUMNS = (STEP_COLUMN, EVENT_DATE)

# Shuffle events by date if output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 5_000


class EventTable:
    """Append-only table of cleaned events. Cleaning writes step 0 and each merge appends one step."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._table = StepTable(spark, path, partition_by=[EVENT_DATE])

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        return self._table.steps()

    def next_step(self) -> int:
        """Return the step number for the next merge."""
        return self._table.next_step()

    def stamp(self) -> tuple[int | None, int]:
        """Return a version token that changes whenever the table is overwritten or appended to."""
        return get_completion_time(self.spark, self._table.folder(0)), self.next_step()

    def replace(
        self,
        events: DataFrame,
        read_options: Mapping[str, Any] | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite the table with ``events`` and save the logs' read options. See ``needs_clustering``."""
        self._table.replace(_with_event_date(events), read_options, cluster)

    def read_as(self) -> dict[str, Any]:
        """Return the options used to read the original logs, which later deliveries must also use."""
        return self._table.notes(0)

    def add(self, step: int, events: DataFrame) -> None:
        """Write ``events`` as the given step. They must not already be in the table."""
        self._table.write(step, _with_event_date(events))

    def pack(self, step: int, fan_in: int) -> None:
        """Compact steps up to ``step`` if a tier is full. Intended for jobs that write many small steps."""
        self._table.pack(step, fan_in)

    def scan(self) -> DataFrame:
        """Return events with the ``event_date`` and ``step`` columns, which allow partition pruning."""
        return self._table.scan()

    def read(self) -> DataFrame:
        """Return all events without the partition columns."""
        return self.scan().drop(*LAYOUT_COLUMNS)

    def annex(self, name: str) -> str:
        """Return the path of a hidden folder for auxiliary data, deleted when the table is overwritten."""
        return storage.join(self.path, f"_{name}")


def needs_clustering(df: DataFrame) -> bool:
    """Return whether writing one file per task and date, without a shuffle, would produce small files."""
    file_groups = _with_event_date(
        df.select("ts", F.spark_partition_id().alias("task"))
    ).groupBy("task", EVENT_DATE)
    return (file_groups.count().agg(F.avg("count")).first()[0] or 0) < MIN_ROWS_PER_FILE


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn(EVENT_DATE, F.expr(event_date("ts")))
