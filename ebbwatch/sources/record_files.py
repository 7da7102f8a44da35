"""Read plain JSON-lines files of feature records, without IDs or envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.text import is_blank


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line as a row with ``file_name`` and the raw text in ``record``."""
    return _lines_to_records(spark.read.text(str(path)))


def read_records_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from files arriving in ``folder``, with the same schema as ``read_records``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines_to_records(reader.text(str(folder)))


def _lines_to_records(lines: DataFrame) -> DataFrame:
    records = lines.selectExpr("_metadata.file_path AS file_name", "value AS record")
    return records.filter(f"NOT {is_blank('record')}")
