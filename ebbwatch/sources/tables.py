"""Parquet tables with a commit marker that distinguishes complete writes from interrupted ones.

A write commits by saving a schema file next to the data. Readers load the schema from that file
and reject folders without it, so partial output is never read as a complete result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.functions.sql import quoted
from ebbwatch.sources import storage

SCHEMA_FILE = "_schema.json"

# For tables that grow with the log. Snappy, Spark's default, compresses titles and dictionary codes poorly.
HIGH_COMPRESSION_CODEC = "zstd"


class UnfinishedTableError(FileNotFoundError):
    """Raised when a table was never written or its last write did not complete."""


def mark_finished(spark: SparkSession, path: str, schema: StructType) -> None:
    """Commit the table at ``path`` by writing its schema file."""
    storage.publish_text(spark, storage.join(path, SCHEMA_FILE), schema.json())


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a committed table."""
    return storage.exists(spark, storage.join(path, SCHEMA_FILE))


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the table's commit time in epoch milliseconds, or ``None`` if it is not committed."""
    return (
        storage.get_modification_time(spark, storage.join(path, SCHEMA_FILE))
        if is_table_complete(spark, path)
        else None
    )


def read_table_schema(spark: SparkSession, path: str) -> StructType:
    """Read the stored schema of the table at ``path``."""
    if not is_table_complete(spark, path):
        raise UnfinishedTableError(f"no finished table at {path}")
    schema_json = storage.read_text(spark, storage.join(path, SCHEMA_FILE))
    return StructType.fromJson(json.loads(schema_json))


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(str(path))
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table committed by ``write_table``."""
    return _scan(spark, path, read_table_schema(spark, path))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, even if ``rows`` is empty, and return a scan of the written data."""
    storage.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(str(path))
    mark_finished(rows.sparkSession, path, rows.schema)
    return _scan(rows.sparkSession, path, rows.schema)


def overwrite_partitions(rows: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return a scan of the whole table.

    Spark stages the new partitions and swaps them in at the end, so the table stays committed throughout.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(str(path))
    if not is_table_complete(rows.sparkSession, path):
        mark_finished(rows.sparkSession, path, rows.schema)
    return _scan(rows.sparkSession, path, rows.schema)
