"""Streaming ingestion and cleaning of incoming log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.sql import named_columns, quoted
from ebbwatch.operators.cleaning import CLEANING_EXPRESSIONS
from ebbwatch.runtime import run_concurrently, materialize
from ebbwatch.sources.event_table import EventTable
from ebbwatch.sources.incremental import StepTable
from ebbwatch.sources.json_lines import REJECTION_REASON, LineFormat, parse_lines
from ebbwatch.streaming.base import StreamJob, deduplicate_stream


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving in a folder as a stream of ``file_name`` and ``line`` rows."""
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines_df = reader.text(str(folder), lineSep="\n")
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


class DeliveryCleaner(StreamJob):
    """Parses a stream of JSON lines into cleaned events, deduplicated across files.

    Malformed lines and lines with missing keys are quarantined with their raw text and all other input
    columns. Lines that match on all of those collapse into one row, with their count in ``copies``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, line_format: LineFormat = LineFormat()
    ) -> None:
        super().__init__(spark, folder)
        self.line_format = line_format
        self.events = EventTable(spark, self._path("events"))
        self.quarantine = StepTable(spark, self._path("quarantine"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Rejected lines keep their input columns, so they are not deduplicated against other lines or events.
        rejected_expr = (
            f"if(reason IS NULL, NULL, struct({', '.join(stream.columns)}, reason))"
        )
        clean_exprs = {
            name: CLEANING_EXPRESSIONS.get(name, quoted(name))
            for name in self.line_format.columns
        }
        parsed_df = parse_lines(stream, self.line_format).selectExpr(
            "*", f"{REJECTION_REASON} AS reason"
        )
        return deduplicate_stream(
            parsed_df.select(*named_columns(**clean_exprs, rejected=rejected_expr)),
            copies="count(*)",
        )

    def store(self, batch: DataFrame, step: int) -> None:
        batch_df = materialize(batch, self.spark)
        rejected_df = batch_df.filter("rejected IS NOT NULL").select(
            "rejected.*", "copies"
        )
        events_df = batch_df.filter("rejected IS NULL").drop("rejected", "copies")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.write(step, rejected_df),
            lambda: self.events.add(step, events_df),
        )
        for table in (self.quarantine, self.events):
            table.pack(step, self.fan_in)

    def result(self) -> DataFrame:
        return self.events.read()
