"""A bounded-size Bloom filter for pruning rows before a shuffle, stored as a table of 64-bit words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import named_columns
from ebbwatch.runtime import materialize

MAY_MATCH = "_may_match"

# Maximum number of words to broadcast, regardless of input size. More hashes raise the false positive rate.
FILTER_WORDS = 2**21


def _word(value: str) -> str:
    return f"pmod({value}, {FILTER_WORDS})"


def _bits(value: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({value}, {shift}) & 63))"
        for shift in (22, 28, 34)
    )


def truncate_hash(value: str) -> str:
    """Mask a hash to the low five bytes used by the filter. The zeroed bytes compress well in shuffles."""
    return f"({value} & {2**40 - 1})"


def hash_filter(rows: DataFrame, column: str) -> DataFrame:
    """Build and materialize a Bloom filter of the 64-bit hashes in ``column``."""
    grouped_by_word = rows.groupBy(*named_columns(_word=_word(column)))
    return materialize(
        grouped_by_word.agg(*named_columns(_bits=f"bit_or({_bits(column)})"))
    )


def with_may_match_flag(rows: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Add ``MAY_MATCH`` without a shuffle. It is true for all hashes in the filter, plus some false positives."""
    joined = rows.join(F.broadcast(words), F.expr(f"_word = {_word(column)}"), "left")
    may_match = F.expr(f"(~coalesce(_bits, 0L) & ({_bits(column)})) = 0")
    return joined.withColumn(MAY_MATCH, may_match).drop("_word", "_bits")
