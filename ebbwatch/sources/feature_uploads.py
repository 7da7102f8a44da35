"""Parse uploaded CSV files of feature records, each with its own header.

Spark's CSV reader applies one header to all files. Instead, each upload is read whole into a single
row and split into records, whose cells are mapped to columns using that file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.numbers import parse_double, to_binary_label
from ebbwatch.functions.sql import literal, literal_list, named_columns
from ebbwatch.schema import FEATURES

_EXPECTED_HEADERS = ("userId", *FEATURES, "churn")

# A cell is an optional quoted section followed by any text up to a comma or line ending.
_CELL_REGEX = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = literal(rf"\G({_CELL_REGEX}(?:,{_CELL_REGEX})*+)(?:\r?\n|\z)")
_CELL_PATTERN = literal(rf"\G,({_CELL_REGEX})")
_QUOTED_PATTERN = literal(r'^"((?:[^"]++|"")*+)"?')
_PREAMBLE_PATTERN = literal(r"^\ufeff?(?:\r?\n)*+")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of uploads as one row per file, with ``file_id``, ``file_name`` and ``csv_text``."""
    return spark.read.text(str(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_name",
        "value AS csv_text",
    )


def _split_cells_expr(record_col: str) -> str:
    unquote_expr = (
        f"""replace(regexp_replace(cell, {_QUOTED_PATTERN}, '$1'), '""', '"')"""
    )
    return f"""CASE
        WHEN contains({record_col}, '"') THEN transform(
            regexp_extract_all(concat(',', {record_col}), {_CELL_PATTERN}),
            cell -> if(startswith(cell, '"'), {unquote_expr}, cell))
        ELSE split({record_col}, ',')
    END"""


def _with_header(uploads: DataFrame) -> DataFrame:
    return (
        uploads.selectExpr(
            "*", f"regexp_replace(csv_text, {_PREAMBLE_PATTERN}, '') AS body"
        )
        .selectExpr("*", f"regexp_extract(body, {_RECORD_PATTERN}) AS first_record")
        .selectExpr(
            "file_id",
            "file_name",
            "body",
            f"{_split_cells_expr('first_record')} AS header",
        )
    )


def split_records(uploads: DataFrame) -> DataFrame:
    """Return one row per record, with its ``cells`` and the header index of each expected column.

    Records are repartitioned before being split into cells, so that a large upload is not parsed
    by a single task.
    """
    indices_expr = f"transform(array({literal_list(_EXPECTED_HEADERS)}), name -> int(array_position(header, name)) - 1)"
    files = _with_header(uploads).selectExpr(
        "file_id",
        "file_name",
        "body",
        "size(header) AS header_cells",
        f"{indices_expr} AS places",
    )
    return (
        files.selectExpr(
            "*",
            f"posexplode_outer(regexp_extract_all(body, {_RECORD_PATTERN})) AS (record_no, record)",
        )
        .filter("record_no > 0 AND record != ''")
        .drop("body")
        .repartition("file_id", "record_no")
        .selectExpr("*", f"{_split_cells_expr('record')} AS cells")
    )


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse the records whose cell count matches their header into a typed feature table."""
    numbers_expr = f"transform(places, place -> {parse_double('get(cells, place)')})"
    value_exprs = {name: f"numbers[{i}]" for i, name in enumerate(_EXPECTED_HEADERS)}
    return (
        records.filter("size(cells) = header_cells")
        .selectExpr("*", f"{numbers_expr} AS numbers")
        .select(
            "file_id",
            *named_columns(
                user_id="nullif(get(cells, places[0]), '')",
                **{name: value_exprs[name] for name in FEATURES},
                churn=to_binary_label(value_exprs["churn"]),
            ),
        )
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records whose cell count differs from their header, including the raw text."""
    return records.filter("size(cells) != header_cells").selectExpr(
        "file_id",
        "file_name",
        "record_no",
        "header_cells",
        "size(cells) AS record_cells",
        "record",
    )


def find_missing_features(uploads: DataFrame) -> DataFrame:
    """Return the feature columns missing from each upload's header."""
    return _with_header(uploads).selectExpr(
        "file_id",
        "file_name",
        f"array_except(array({literal_list(FEATURES)}), header) AS absent",
    )
