"""Shared streaming job utilities: deduplication, micro-batch writes, query start and recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.sql import named_columns, quoted
from ebbwatch.operators.features import add_tallies
from ebbwatch.runtime import is_local, scratch_scope, session_defaults
from ebbwatch.sources import storage
from ebbwatch.sources.incremental import COMPACTION_FAN_IN, KeyedTable, MergedTable

# State never expires, so keep it on disk in RocksDB and upload only the changelog for each batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None, **aggregates: str
) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), emitting each key in its first micro-batch.

    ``dropDuplicates`` would send every duplicate of a row to one task. An aggregation combines them
    before the shuffle, and a key is new if and only if its first and last micro-batch are the same.
    ``aggregates`` define extra columns, computed over the duplicates in that first micro-batch.
    """
    keys = stream.columns if keys is None else keys
    non_key_exprs = {
        name: f"first({quoted(name)})" for name in stream.columns if name not in keys
    }
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*map(quoted, keys))
        .agg(
            *named_columns(
                _is_new="min(_batch_time) = max(_batch_time)",
                **non_key_exprs,
                **aggregates,
            )
        )
        .filter("_is_new")
        .select(*map(quoted, stream.columns), *aggregates)
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset session configs while a query starts."""
    settings = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each partition opens its own state store, and a single machine gains nothing from 200 of them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, settings):
        yield


class StreamJob(ABC):
    """Base class for streaming jobs whose checkpoint and tables live in one folder on shared storage.

    Micro-batch ``n`` is written as step ``n`` of the job's tables and depends only on earlier steps.
    Writes are idempotent: a micro-batch replayed after a restart rewrites the same step, so no data
    is lost or double-counted. To resume, start the job on the same folder.
    """

    # Number of micro-batches, or compacted folders of the same tier, to compact into one folder.
    fan_in = COMPACTION_FAN_IN

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows that each micro-batch writes."""

    @abstractmethod
    def store(self, batch: DataFrame, step: int) -> None:
        """Write one micro-batch of prepared rows. ``batch`` must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. '1 minute') or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._path("checkpoint"))
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch: DataFrame, step: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, step)

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)

    def _keyed_table(
        self, name: str, *keys: str, order: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), keys, self.fan_in, order)

    def _summed_table(
        self, name: str, *keys: str, order: Sequence[str] = ()
    ) -> MergedTable:
        return MergedTable(
            self.spark,
            self._path(name),
            partial(add_tallies, keys=keys),
            self.fan_in,
            order,
        )
