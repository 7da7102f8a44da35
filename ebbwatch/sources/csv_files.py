"""CSV reader and writer with matching options, so that data round-trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.sources import storage

# Use standard CSV quoting, and disable Spark's default whitespace trimming and backslash escapes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header; ``.csv.gz`` if ``compressed``."""
    storage.require_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_DIALECT
    )
    (writer.options(**_FAST_GZIP_OPTIONS) if compressed else writer).csv(str(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. Empty fields are null; a mismatched header or malformed field is an error."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(str(path), multiLine=True, mode="FAILFAST", enforceSchema=False)
