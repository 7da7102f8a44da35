"""Clean raw logs: union the sources, separate rows without a user ID, fill defaults and deduplicate.

Normalization must precede deduplication: rows that differ only in whitespace around ``user_id``,
or in a null versus its default value, are duplicates of the same event.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import (
    fingerprint,
    literal,
    literal_list,
    named_columns,
    quoted,
)
from ebbwatch.functions.text import is_blank, strip_whitespace
from ebbwatch.functions.time import event_date
from ebbwatch.operators.membership import (
    MAY_MATCH,
    hash_filter,
    truncate_hash,
    with_may_match_flag,
)
from ebbwatch.runtime import EVENTS_PER_TASK, create_small_dataframe
from ebbwatch.schema import EVENT_DEFAULTS, EVENT_TYPES, ORIGIN_COLUMNS, UNREADABLE_LINE

LogsBySource = Mapping[str, DataFrame]

ALL_SOURCES = "all"

# Maps each column modified by cleaning to the SQL expression for its cleaned value.
CLEANING_EXPRESSIONS = {
    "user_id": strip_whitespace("user_id"),
    "length": "nanvl(length, NULL)",
    **{
        name: f"coalesce({name}, {literal(default)})"
        for name, default in EVENT_DEFAULTS.items()
    },
}

# Duplicates always share this hash. Collisions are harmless: they only trigger a full row comparison.
_LIKENESS = truncate_hash("xxhash64(user_id, ts, session_id, item_in_session, page)")

# Approximate limit on hashes counted per task, so task memory does not grow with the log size.
HASHES_PER_TASK = 1_000_000


def union_logs(logs: LogsBySource) -> DataFrame:
    """Union logs by column name and tag each row with its ``source``. Missing columns are null."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (log.withColumn("source", F.lit(source)) for source, log in logs.items()),
    )
    existing_cols = combined.columns
    schema_cols = [
        name if name in existing_cols else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in EVENT_TYPES.items()
    ]
    extra_cols = [
        quoted(name)
        for name in existing_cols
        if name not in (*ORIGIN_COLUMNS, *EVENT_TYPES)
    ]
    return combined.selectExpr(*ORIGIN_COLUMNS, *schema_cols, *extra_cols)


def get_event_columns(rows: DataFrame) -> list[str]:
    """Return the deduplication key: every column except the origin columns."""
    return [name for name in rows.columns if name not in ORIGIN_COLUMNS]


def keyless_rows(rows: DataFrame) -> DataFrame:
    """Return rows without a user ID, unmodified, with a ``reason`` of 'null', 'empty' or 'blank'."""
    reason = "CASE WHEN user_id IS NULL THEN 'null' WHEN user_id = '' THEN 'empty' ELSE 'blank' END"
    return rows.filter(is_blank("user_id")).select("*", *named_columns(reason=reason))


def filter_rows_with_user_id(rows: DataFrame) -> DataFrame:
    """Return rows with a non-blank ``user_id``, with its surrounding whitespace stripped."""
    valid_rows = rows.filter(f"NOT {is_blank('user_id')}")
    return valid_rows.withColumn("user_id", F.expr(strip_whitespace("user_id")))


def normalize_events(rows: DataFrame) -> DataFrame:
    """Drop rows without a user ID, trim IDs, fill defaults and null out NaN lengths (batch or streaming)."""
    existing_cols = rows.columns
    cleaned_cols = {
        name: F.expr(expr)
        for name, expr in CLEANING_EXPRESSIONS.items()
        if name in existing_cols
    }
    return (
        rows.filter(f"NOT {is_blank('user_id')}")
        .withColumns(cleaned_cols)
        .drop(UNREADABLE_LINE)
    )


def project_with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the origin columns and ``columns``, and hash all other event columns into a 128-bit fingerprint.

    Distinct events stay distinct, while long text columns that a job never reads are kept out of
    its shuffle and its streaming state.
    """
    hashed_cols = [name for name in get_event_columns(rows) if name not in columns]
    origin_cols = [name for name in ORIGIN_COLUMNS if name in rows.columns]
    return rows.select(
        *origin_cols,
        *map(quoted, columns),
        *named_columns(**fingerprint(rows, hashed_cols)),
    )


def _first_line_aggregates(sources: Sequence[str]) -> dict[str, str]:
    # One scalar min per source keeps this a hash aggregate; a min over structs would force a sort aggregate.
    return {
        f"_line_{i}": f"min(line_no) FILTER (WHERE source = {literal(source)})"
        for i, source in enumerate(sources)
    }


def _first_source_expr(sources: Sequence[str]) -> str:
    cases = (
        f"WHEN _line_{i} IS NOT NULL THEN {literal(name)}"
        for i, name in enumerate(sources)
    )
    return f"CASE {' '.join(cases)} END"


def deduplicate_events(rows: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row per event, with the origin of its first occurrence by source order, then line number."""
    columns = [quoted(name) for name in get_event_columns(rows)]
    line_aggregates = _first_line_aggregates(sources)
    origin_cols = named_columns(
        source=_first_source_expr(sources),
        line_no=f"coalesce({', '.join(line_aggregates)})",
    )
    return (
        rows.groupBy(*columns)
        .agg(*named_columns(**line_aggregates))
        .select(*origin_cols, *columns)
    )


def _find_duplicate_hashes(hashes: DataFrame, n_rows: int) -> DataFrame:
    """Return the hashes that occur more than once, counted in partitions of bounded size.

    Nearly all hashes are unique, so partial aggregation before the shuffle would only waste memory.
    """
    num_partitions = max(
        hashes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / HASHES_PER_TASK),
    )
    return (
        hashes.repartition(num_partitions, "_likeness")
        .groupBy("_likeness")
        .count()
        .filter("count > 1")
    )


def _split_duplicate_candidates(
    rows: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split into guaranteed-unique rows and duplicate candidates, shuffling only one hash per row."""
    hashed = rows.withColumn("_likeness", F.expr(_LIKENESS))
    duplicate_filter = hash_filter(
        _find_duplicate_hashes(hashed.select("_likeness"), n_rows), "_likeness"
    )
    flagged = with_may_match_flag(hashed, "_likeness", duplicate_filter).drop(
        "_likeness"
    )
    # Match the output of deduplicate_events: -0.0 becomes 0.0, and source is null when line_no is null.
    normalized_cols = {
        name: F.col(quoted(name)) + 0.0
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    normalized_cols["source"] = F.expr("nvl2(line_no, source, NULL)")
    unique_rows = flagged.filter(f"NOT {MAY_MATCH}").withColumns(normalized_cols)
    return unique_rows.drop(MAY_MATCH), flagged.filter(MAY_MATCH).drop(MAY_MATCH)


def clean_events(logs: LogsBySource, by_date: bool = True) -> DataFrame:
    """Normalize and deduplicate the logs, which are keyed by source name in input order.

    For large logs, only duplicate candidates are shuffled and compared in full. With ``by_date`` they
    are then rebalanced by event date; callers that shuffle all events anyway can disable this. Unique
    rows stay in their input partitions. The logs should be plain scans.
    """
    raw = union_logs(logs)
    if (n_rows := raw.count()) <= EVENTS_PER_TASK:
        return deduplicate_events(normalize_events(raw), list(logs))
    unique_rows, candidates = _split_duplicate_candidates(normalize_events(raw), n_rows)
    deduplicated = deduplicate_events(candidates, list(logs))
    if by_date:
        with_date = deduplicated.withColumn("_date", F.expr(event_date("ts")))
        deduplicated = with_date.hint("rebalance", "_date").drop("_date")
    return unique_rows.unionByName(deduplicated)


def select_clean_events(logs: LogsBySource, columns: Sequence[str]) -> DataFrame:
    """Return the same rows as ``clean_events(logs).select(columns)``, with a much smaller shuffle."""
    event_cols = [name for name in columns if name not in ORIGIN_COLUMNS]

    def deduplicate_and_select(rows: DataFrame) -> DataFrame:
        rows = project_with_fingerprint(rows, event_cols)
        if len(event_cols) == len(columns):
            return rows.drop(*ORIGIN_COLUMNS).distinct().select(*columns)
        return deduplicate_events(rows, list(logs)).select(*columns)

    raw = union_logs(logs)
    if (n_rows := raw.count()) <= EVENTS_PER_TASK:
        return deduplicate_and_select(normalize_events(raw))
    unique_rows, candidates = _split_duplicate_candidates(normalize_events(raw), n_rows)
    return unique_rows.select(*columns).union(deduplicate_and_select(candidates))


def input_order_expr(sources: Sequence[str]) -> str:
    """Return a SQL sort key that orders rows by source and line number, regardless of event time."""
    return f"struct(array_position(array({literal_list(sources)}), source), line_no)"


def build_cleaning_audit(logs: LogsBySource) -> DataFrame:
    """Reconcile raw row counts per source and overall: missing user ID, duplicate or clean."""
    sources = list(logs)
    raw = union_logs(logs)
    source_rollup_expr = f"explode(array(source, '{ALL_SOURCES}')) AS source"

    raw_counts = (
        raw.groupBy("source")
        .agg(
            *named_columns(
                rows_read="count(*)",
                keyless_rows=f"count_if({is_blank('user_id')})",
                filled_rows=f"""count_if(NOT {is_blank("user_id")}
                    AND (level IS NULL OR gender IS NULL OR page IS NULL))""",
            )
        )
        .selectExpr(source_rollup_expr, "rows_read", "keyless_rows", "filled_rows")
    )
    clean_counts = (
        select_clean_events(logs, ["source", "user_id"])
        .selectExpr(source_rollup_expr, "user_id")
        .groupBy("source")
        .agg(*named_columns(clean_rows="count(*)", users="count(DISTINCT user_id)"))
    )
    cols_by_source = {
        source: set(log.columns) - {"line_no", UNREADABLE_LINE}
        for source, log in logs.items()
    }
    cols_by_source[ALL_SOURCES] = set().union(*cols_by_source.values())
    column_counts = create_small_dataframe(
        raw.sparkSession,
        [
            {"source": source, "n_columns": len(columns)}
            for source, columns in cols_by_source.items()
        ],
        "source string, n_columns int",
    )

    def sum_or_zero(column: str) -> str:
        return f"coalesce(sum({column}), 0)"

    return (
        column_counts.unionByName(raw_counts, allowMissingColumns=True)
        .unionByName(clean_counts, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *named_columns(
                n_columns="max(n_columns)",
                rows_read=sum_or_zero("rows_read"),
                keyless_rows=sum_or_zero("keyless_rows"),
                filled_rows=sum_or_zero("filled_rows"),
                surplus_rows=" - ".join(
                    map(sum_or_zero, ["rows_read", "keyless_rows", "clean_rows"])
                ),
                clean_rows=sum_or_zero("clean_rows"),
                users=sum_or_zero("users"),
            )
        )
    )
