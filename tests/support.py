"""Test data builders and DataFrame assertion helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.forest import NODE_COLUMNS, Forest
from ebbwatch.operators.preparation import Scaler
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import EVENT_TYPES, FEATURE_TABLE_SCHEMA, FEATURES, to_ddl
from ebbwatch.sources import storage

LOG_SCHEMA = f"line_no bigint, {to_ddl(EVENT_TYPES)}"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_ms(iso_string: str) -> int:
    """Convert a UTC date or datetime string to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_string).replace(tzinfo=UTC).timestamp() * 1000
    )


def event(user_id: str | None, ts: int | None, **overrides) -> dict:
    """Build an event with default field values and the given overrides."""
    return {
        "user_id": user_id,
        "ts": ts,
        "page": "Home",
        "level": "free",
        "status": 200,
    } | overrides


def create_log_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Create a log DataFrame from the given events, with ``line_no`` starting at 1."""
    return create_small_dataframe(
        spark, [{"line_no": n, **e} for n, e in enumerate(events, 1)], LOG_SCHEMA
    )


def record(user_id: str | None, churn: int | None = 0, **overrides) -> dict:
    """Build a feature record in which every feature is zero unless overridden."""
    return {
        "user_id": user_id,
        **dict.fromkeys(FEATURES, 0),
        "churn": churn,
    } | overrides


def create_features_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a feature DataFrame, including ``batch_id`` if the first record has one."""
    records = list(records)
    has_batch_id = bool(records) and "batch_id" in records[0]
    return create_small_dataframe(
        spark,
        records,
        (
            f"batch_id bigint, {FEATURE_TABLE_SCHEMA}"
            if has_batch_id
            else FEATURE_TABLE_SCHEMA
        ),
    )


def generate_learnable_records(
    count: int, seed: int = 0, shift: int = 0, **overrides
) -> list[dict]:
    """Generate records whose churn probability increases with ``days_since_last_activity``.

    ``shift`` is added to ``total_events``, ``total_sessions`` and ``total_listen_time``.
    """
    rng = np.random.default_rng(seed)
    return [
        record(
            f"user-{seed}-{n}",
            churn=int(rng.random() < (days + 1) / 40),
            days_since_last_activity=days,
            total_events=int(rng.integers(50)) + shift,
            total_sessions=int(rng.integers(10)) + shift,
            total_listen_time=float(rng.random()) + shift,
        )
        | overrides
        for n, days in enumerate(rng.integers(30, size=count).tolist())
    ]


def make_decision_stump(
    feature: str, threshold: float, low: float, high: float, run_id: int | None = None
) -> Forest:
    """Build a single-split forest that predicts ``low`` at or below the threshold and ``high`` above it."""
    nodes = [
        (
            0,
            1,
            False,
            FEATURES.index(feature),
            float(threshold),
            2 - low - high,
            low + high,
        ),
        (0, 2, True, -1, 0.0, 1 - low, low),
        (0, 3, True, -1, 0.0, 1 - high, high),
    ]
    return Forest(Scaler.identity(), pd.DataFrame(nodes, columns=NODE_COLUMNS), run_id)


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the number of shuffle records written by its own plan."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffled_bytes(df: DataFrame) -> int:
    """Collect the DataFrame and return the number of shuffle bytes written by its own plan."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupting(*path_parts: str) -> Iterator[None]:
    """Simulate a crash just before the first commit of each table whose path contains any of ``path_parts``."""
    original_publish = storage.publish_text
    crashed_paths = set()

    def publish_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if path not in crashed_paths and any(part in path for part in path_parts):
            crashed_paths.add(path)
            raise SimulatedCrash(f"stopped before {path}")
        original_publish(spark, path, text)

    with mock.patch.object(storage, "publish_text", publish_or_crash):
        yield


def expect_crash():
    """Return a context manager asserting that the block raises a crash injected by ``interrupting``."""
    return pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="stopped before"
    )


@contextmanager
def stopping_before(path_part: str) -> Iterator[None]:
    """Simulate a crash before the matching table is committed, and assert that the crash occurs."""
    with interrupting(path_part), expect_crash():
        yield


def write_parquet(path: Path, records: Iterable[Mapping], schema: str) -> None:
    """Write records to a single Parquet file. Missing keys become null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), pa.schema(fields)), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by a unique key. Composite keys become tuples."""
    collected_rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in collected_rows
    }
    assert len(rows_by_key) == len(collected_rows), f"{keys} is not a key"
    return rows_by_key


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC-AUC by comparing every pair of churned and retained users."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\ninstead of\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [key(value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
