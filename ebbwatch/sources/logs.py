"""Read raw event logs from Parquet tables or JSON-lines files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.sql import named_columns
from ebbwatch.functions.text import is_blank
from ebbwatch.functions.time import to_milliseconds
from ebbwatch.operators.ordered import with_positions
from ebbwatch.runtime import map_concurrently, materialize, create_small_dataframe
from ebbwatch.schema import EVENT_TYPES, TABLE_SCHEMAS, UNREADABLE_LINE, to_ddl
from ebbwatch.sources import storage
from ebbwatch.sources.json_lines import LineFormat, parse_lines

# Each file in a folder gets its own range of line IDs, large enough for a one-terabyte file.
_LINE_IDS_PER_FILE = 2**40
_ROWS_PER_TASK = 2**33

# Broadcast the starting line IDs (16 bytes per file) for up to this many files.
MAX_BROADCAST_FILES = 2**22

_FILE_COLUMNS = {
    "file_name": "_metadata.file_path",
    "delivered_at": "convert_timezone('UTC', _metadata.file_modification_time)",
}
_LINE_FORMAT_METADATA_KEY = "read_as"


def cast_to_declared_types(log: DataFrame) -> DataFrame:
    """Cast the known event columns to their declared types, leaving other columns unchanged."""
    casts = {
        name: F.col(name).cast(EVENT_TYPES[name])
        for name, data_type in log.dtypes
        if EVENT_TYPES.get(name, data_type) != data_type
    }
    return log.withColumns(casts) if casts else log


def read_parquet_log(
    spark: SparkSession, path: str, time_unit: str = "ms"
) -> DataFrame:
    """Read a Parquet log that includes ``line_no``, merging the schemas of all its files."""
    log = cast_to_declared_types(spark.read.parquet(str(path), mergeSchema=True))
    if time_unit == "ms":
        return log
    return _with_format_metadata(
        log.withColumn("ts", F.expr(to_milliseconds("ts", time_unit))),
        LineFormat(time_unit),
    )


def infer_stream_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of existing files, plus declared columns that later files may contain."""
    existing_schema = spark.read.parquet(str(path), mergeSchema=True).schema
    declared_schema = StructType.fromDDL(to_ddl(EVENT_TYPES))
    return StructType(
        [
            *existing_schema,
            *(
                field
                for field in declared_schema
                if field.name not in existing_schema.names
            ),
        ]
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List each file's ``path``, ``length``, ``file_name`` and ``delivered_at`` without reading its content."""
    listing = spark.read.format("binaryFile").load(paths)
    return listing.select("path", "length", *named_columns(**_FILE_COLUMNS))


def read_lines(
    spark: SparkSession, path: str, excluded_files: DataFrame | None = None
) -> DataFrame:
    """Read a text file or folder as rows of ``line_id``, ``file_name``, ``delivered_at`` and ``line``.

    ``line_id`` increases within each file and across files in name order. It is not consecutive: each
    split of a large file starts at its byte offset, which avoids an extra pass to count lines.
    Files that match ``excluded_files`` on name and modification time are not opened.
    """
    paths = [str(path)]
    if excluded_files is not None:
        new_files = list_files(spark, paths).join(
            excluded_files, list(_FILE_COLUMNS), "left_anti"
        )
        paths = [
            storage.escape_glob(row.path) for row in new_files.select("path").collect()
        ]
        if not paths:
            return create_small_dataframe(spark, [], TABLE_SCHEMAS["inbox_lines"])
    files = list_files(spark, paths).select("file_name")
    id_ranges = materialize(
        with_positions(files, [], ["file_name"]).select(
            *named_columns(
                file="xxhash64(file_name)",
                first_id=f"1 + position * {_LINE_IDS_PER_FILE}",
            )
        )
    )
    lines = spark.read.text(paths, lineSep="\n").select(
        *named_columns(
            **_FILE_COLUMNS,
            file="xxhash64(_metadata.file_path)",
            place=f"_metadata.file_block_start + monotonically_increasing_id() % {_ROWS_PER_TASK}",
            line="value",
        )
    )
    joined_df = lines.join(
        (
            F.broadcast(id_ranges)
            if id_ranges.count() <= MAX_BROADCAST_FILES
            else id_ranges
        ),
        "file",
    )
    return joined_df.selectExpr("first_id + place AS line_id", *_FILE_COLUMNS, "line")


def read_json_log(
    spark: SparkSession, path: str, time_unit: str = "ms", fields: Sequence[str] = ()
) -> DataFrame:
    """Read a JSON-lines log with ``line_no``, the event columns, the given ``fields`` and ``other_fields``.

    Blank lines are skipped. A malformed line keeps only its raw text, in ``unreadable_line``;
    cleaning rejects it because it has no user ID.
    """
    line_format = LineFormat(time_unit, fields, keep_others=True)
    lines = read_lines(spark, path).filter(f"NOT {is_blank('line')}")
    log = parse_lines(lines.selectExpr("line_id AS line_no", "line"), line_format)
    log = log.withColumn(UNREADABLE_LINE, F.expr("if(parsed, NULL, line)"))
    # Materialize because cleaning reads the log repeatedly, and parsing costs far more than a Parquet scan.
    return _with_format_metadata(materialize(log.drop("line", "parsed")), line_format)


def read_log(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    time_unit: str = "ms",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Read a log as 'parquet' or 'json', converting ``ts`` from ``time_unit`` to milliseconds.

    By default, paths ending in .json or .jsonl are read as JSON. ``fields`` lists JSON fields outside
    the event schema to extract as separate columns.
    """
    has_json_extension = (
        str(path).rstrip("/").removesuffix(".gz").endswith((".json", ".jsonl"))
    )
    if {"json": True, "parquet": False, None: has_json_extension}[file_format]:
        return read_json_log(spark, path, time_unit, fields)
    return read_parquet_log(spark, path, time_unit)


def infer_delivery_format(logs: Iterable[DataFrame]) -> LineFormat:
    """Infer the format for later deliveries from the last log's time unit and the fields of all logs."""
    format_metadata = (
        log.schema["ts"].metadata.get(_LINE_FORMAT_METADATA_KEY, {})
        for log in logs
        if "ts" in log.columns
    )
    formats = [LineFormat(), *(LineFormat(**options) for options in format_metadata)]
    fields = dict.fromkeys(field for fmt in formats for field in fmt.fields)
    return LineFormat(
        formats[-1].time_unit, list(fields), any(fmt.keep_others for fmt in formats)
    )


@dataclass(frozen=True)
class LogFiles:
    """Log paths keyed by source name in input order, with the options to pass to ``read_log``."""

    paths: Mapping[str, str]
    file_format: str | None = None
    time_unit: str = "ms"
    fields: Sequence[str] = ()

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the logs and return them keyed by source name."""

        def read_source(path: str) -> DataFrame:
            return read_log(spark, path, self.file_format, self.time_unit, self.fields)

        return dict(
            zip(self.paths, map_concurrently(spark, read_source, self.paths.values()))
        )

    def stamp(self, spark: SparkSession) -> list[tuple[int, int | None]]:
        """Return a fingerprint that changes whenever a log file is added, removed or rewritten."""

        def fingerprint_files(path: str) -> tuple[int, int | None]:
            files = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
            digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
            return tuple(files.selectExpr("count(*)", digest_expr).first())

        return map_concurrently(spark, fingerprint_files, self.paths.values())


def _with_format_metadata(log: DataFrame, line_format: LineFormat) -> DataFrame:
    return log.withMetadata("ts", {_LINE_FORMAT_METADATA_KEY: asdict(line_format)})
