"""Parse raw JSON log lines into typed events and profile the fields they contain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import json
from ebbwatch.functions.numbers import is_integer, parse_double, parse_integral
from ebbwatch.functions.sql import literal_list, named_columns, quoted
from ebbwatch.functions.text import is_blank
from ebbwatch.functions.time import parse_iso_milliseconds, to_milliseconds
from ebbwatch.runtime import materialize
from ebbwatch.schema import (
    EVENT_TYPES,
    JSON_FIELDS,
    ORIGIN_COLUMNS,
    OTHER_FIELDS,
    UNREADABLE_LINE,
)
from ebbwatch.sources import storage
from ebbwatch.sources.event_table import LAYOUT_COLUMNS

# The reason a line is rejected after parsing, or null if it is a valid event.
REJECTION_REASON = f"""CASE
    WHEN NOT parsed THEN 'unreadable'
    WHEN {is_blank("user_id")} THEN 'keyless'
END"""

# Compressed files are not splittable, so keep each one small enough for a single task to parse.
MAX_COMPRESSED_LINES = 50_000

_WORKING_COLUMNS = (
    OTHER_FIELDS,
    UNREADABLE_LINE,
    "parsed",
    "reason",
    "rejected",
    "copies",
)
_DELIVERY_COLUMNS = ("line_id", "file_name", "delivered_at", "line")
_RESERVED_NAMES = (
    "",
    *EVENT_TYPES,
    *ORIGIN_COLUMNS,
    *LAYOUT_COLUMNS,
    *_WORKING_COLUMNS,
    *_DELIVERY_COLUMNS,
)


@dataclass(frozen=True)
class LineFormat:
    """Options for parsing JSON lines into events.

    ``ts`` is converted to milliseconds from an ISO 8601 string or a number in ``time_unit``. ``fields``
    lists fields outside the event schema to extract as string columns. With ``keep_others``, all
    remaining non-null fields are collected in ``other_fields``, with no limit on their number.
    """

    time_unit: str = "ms"
    fields: Sequence[str] = ()
    keep_others: bool = False

    @property
    def sent_as(self) -> dict[str, str]:
        """Mapping of column name to source JSON field. Underscores are appended to avoid name collisions."""
        column_to_field = dict(JSON_FIELDS)
        used_names = set(_RESERVED_NAMES)
        for field in sorted(set(self.fields) - set(JSON_FIELDS.values())):
            name = field
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            column_to_field[name] = field
        return column_to_field

    @property
    def columns(self) -> list[str]:
        """The column names of a parsed event."""
        return [*self.sent_as, OTHER_FIELDS] if self.keep_others else list(self.sent_as)


def _typed_value_expr(column: str, tagged_expr: str, time_unit: str) -> str:
    if column == OTHER_FIELDS:
        return tagged_expr
    if column not in EVENT_TYPES:
        return json.untag_value(tagged_expr)
    text_expr = json.untag_scalar(tagged_expr)
    data_type = EVENT_TYPES[column]
    if column == "user_id":
        return f"if({json.is_string(tagged_expr)} OR {is_integer(tagged_expr)}, {text_expr}, NULL)"
    if column == "ts":
        epoch_ms = to_milliseconds(parse_integral(text_expr, data_type), time_unit)
        return f"coalesce({epoch_ms}, {parse_iso_milliseconds(text_expr)})"
    if data_type == "string":
        return f"if({json.is_string(tagged_expr)}, {text_expr}, NULL)"
    return (
        parse_double(text_expr)
        if data_type == "double"
        else parse_integral(text_expr, data_type)
    )


def parse_lines(lines: DataFrame, line_format: LineFormat = LineFormat()) -> DataFrame:
    """Add ``parsed`` and the event columns to a batch or streaming DataFrame with a string column ``line``.

    A line that is not a single JSON object has ``parsed`` false and null event columns. A value that
    does not match its column's type nulls only that column. For duplicate keys, the last value is used.
    """
    tagged_fields = {
        name: json.STRING_TAG + field for name, field in line_format.sent_as.items()
    }
    if line_format.keep_others:
        fields_expr = json.parse_fields_with_extras(
            "_tagged", tagged_fields, OTHER_FIELDS
        )
    else:
        fields_expr = json.parse_json_fields("_tagged", tagged_fields)
    time_unit = line_format.time_unit
    value_exprs = {
        name: _typed_value_expr(name, f"_fields.{quoted(name)}", time_unit)
        for name in line_format.columns
    }
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    return (
        lines.withColumn("_tagged", F.expr(json.tag_strings("line")))
        .selectExpr(
            *map(quoted, lines.columns),
            f"explode_outer(array({fields_expr})) AS _fields",
        )
        .select("*", *named_columns(parsed="_fields IS NOT NULL", **value_exprs))
        .drop("_fields")
    )


def write_json_lines(
    rows: DataFrame, path: str, compression: str | None = None
) -> None:
    """Overwrite ``path`` with a folder of JSON-lines files, one object per row.

    ``compression`` is a Spark text compression codec, such as 'gzip' or 'snappy'.
    """
    storage.require_replaceable(rows.sparkSession, path)
    options = (
        {"compression": compression, "maxRecordsPerFile": MAX_COMPRESSED_LINES}
        if compression
        else {}
    )
    rows.write.mode("overwrite").options(**options).json(str(path))


def explode_fields(rows: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each JSON object in column ``text`` into one ``field``/``value`` row per top-level key.

    For duplicate keys, the last value is used. Every object, even an empty one, also produces a row with
    a null ``field``, so that objects can be counted in the same pass. Non-object input produces no rows.
    """
    objects = rows.selectExpr(
        *keep, f"explode_outer(array({json.parse_json_map(text)})) AS fields"
    )
    reversed_entries = objects.filter("fields IS NOT NULL").selectExpr(
        *keep,
        "array_append(reverse(map_keys(fields)), string(NULL)) AS names",
        "reverse(map_values(fields)) AS texts",
        "size(array_distinct(map_keys(fields))) = size(fields) AS all_differ",
    )
    return (
        reversed_entries.selectExpr("*", "posexplode_outer(names) AS (place, field)")
        .filter(
            "all_differ OR field IS NULL OR array_position(names, field) = place + 1"
        )
        .selectExpr(*keep, "field", "get(texts, place) AS value")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files in which each top-level field occurs with each JSON type."""
    tagged_lines = lines.select(
        "file_name", *named_columns(line=json.tag_strings("line"))
    )
    counts = materialize(
        explode_fields(tagged_lines, "line", keep=["file_name"])
        .select(
            "file_name",
            *named_columns(
                field=json.untag_scalar("field"), json_type=json.json_type("value")
            ),
        )
        .groupBy("field", "json_type")
        .agg(*named_columns(n_lines="count(*)", n_files="count(DISTINCT file_name)"))
    )
    object_count = counts.filter("field IS NULL").select("n_lines").scalar()
    return counts.filter("field IS NOT NULL").select(
        "field",
        "json_type",
        *named_columns(known=f"field IN ({literal_list(JSON_FIELDS.values())})"),
        "n_lines",
        "n_files",
        (F.col("n_lines") / object_count).alias("share"),
    )
