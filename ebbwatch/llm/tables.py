"""Materialization of intermediate tables on shared storage, and the key for joining results to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.runtime import new_scratch_path, scratch_scope

DOCUMENT_KEY_TYPE = "struct<id: long, digest: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so check the page size after every row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The table survives executor loss, so upstream shuffle files are released immediately.

    Also use this before joining an aggregate back on a potentially skewed key: adaptive query execution
    can split a skewed join of two tables, but not one that shares its shuffle with an aggregation.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id. Duplicate rows share a key."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text").alias("digest"),
    )


def pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` as a select-list expression that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions. This evaluates a
    Python UDF twice, and recomputes an array for every element of a lambda that references it. A
    single-row generator prevents this, while still allowing filters on other columns to reach the scan.
    """
    return F.explode_outer(F.array(column))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
