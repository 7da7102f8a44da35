"""Helpers for quoting SQL identifiers and literals, and converting expression strings to columns."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
_LOSSLESS_TIMESTAMP_OPTIONS = """map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyyMMddHHmmss.SSSSSS',
    'timestampNTZFormat', 'yyyyMMddHHmmss.SSSSSS'
)"""


def literal(value: str | float | date) -> str:
    """Format a SQL literal. Integers become ``bigint`` and floats ``double``, with no loss of precision."""
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({int(value)}L)"


def literal_list(values: Iterable[str | float | date]) -> str:
    """Format comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def fingerprint(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build two 64-bit hashes of the given columns, used together as a row comparison key.

    Spark's hash functions skip nulls, so each non-null value is tagged with its column. Null columns do
    not affect the hash, so fingerprints stay valid when columns are added to a log's schema.
    """
    hash_args = ""
    for name in sorted(columns):
        column = quoted(name)
        data_type = df.schema[name].dataType
        hash_args += f", nvl2({column}, {literal(zlib.crc32(name.encode()))}, NULL), "
        is_nested = isinstance(data_type, ArrayType | MapType | StructType)
        hash_args += (
            f"to_json({_maps_to_sorted_entries(column, data_type)}, {_LOSSLESS_TIMESTAMP_OPTIONS})"
            if is_nested
            else column
        )
    return {f"_fingerprint_{seed}": f"xxhash64({seed}{hash_args})" for seed in (1, 2)}


def content_digest(columns: Iterable[str]) -> str:
    """Build an order-independent aggregate hash for checking whether two groups contain the same rows."""
    row_hash = f"xxhash64(to_json(struct({', '.join(map(quoted, columns))})))"
    return f"xxhash64(sum(CAST({row_hash} AS decimal(28, 0))))"


def _maps_to_sorted_entries(value: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively replace every map in the value with a sorted array of its entries."""
    item = f"_item_{depth}"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({_maps_to_sorted_entries(f'map_entries({value})', ArrayType(entry_type), depth)})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {item} -> {_maps_to_sorted_entries(item, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        fields = (
            _maps_to_sorted_entries(
                f"{value}.{quoted(field.name)}", field.dataType, depth
            )
            for field in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    return value
