"""Catalog of the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.schema import TABLE_SCHEMAS
from ebbwatch.sources import storage
from ebbwatch.sources.logs import (
    LogFiles,
    read_parquet_log,
    infer_stream_schema,
    cast_to_declared_types,
)

# Log tables by source name. Deduplication keeps the event from the log listed first.
LOG_TABLES = {"sample": "listen_sample", "full": "listen_log"}

# A core needs a few hundred megabytes of memory to aggregate this much Parquet log data.
BATCH_BYTES_PER_CORE = 16 * 2**20


@dataclass(frozen=True)
class Catalog:
    """Reads the tables in ``folder`` by name. A table is a single Parquet file or a folder of them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return storage.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        if name in LOG_TABLES.values():
            return read_parquet_log(self.spark, self.path(name))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def log_files(self) -> LogFiles:
        """Return the locations of the raw logs."""
        return LogFiles(
            {source: self.path(name) for source, name in LOG_TABLES.items()}
        )

    def logs(self) -> dict[str, DataFrame]:
        """Read the raw logs, keyed by source name in input order."""
        return self.log_files().read(self.spark)

    def stream(
        self, name: str, files_per_batch: int | None = None, paced: bool = False
    ) -> DataFrame:
        """Read the named table as a stream of existing and newly arriving files.

        Unless ``files_per_batch`` is given, ``paced`` rate-limits the stream so a backlog is processed in
        micro-batches sized to the core count. A micro-batch always contains at least one whole file.
        """
        schema = TABLE_SCHEMAS.get(name) or infer_stream_schema(
            self.spark, self.path(name)
        )
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif paced:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        df = reader.parquet(
            storage.join(storage.escape_glob(self.folder), f"{name}[.]parquet")
        )
        return cast_to_declared_types(df) if name in LOG_TABLES.values() else df
