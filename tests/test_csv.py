"""Tests for reading and writing CSV, using Python's csv module as a reference."""

from __future__ import annotations

import csv
import io
import math
import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ebbwatch.operators.drift import drift_report
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import FEATURES
from ebbwatch.sources.batches import read_features
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.tables import read_table
from tests.support import assert_same_table, collect_by_key, rows


def test_arbitrary_strings_and_numbers_round_trip(spark, tmp_path):
    # Build synthetic cells from tokens that commonly break CSV parsing.
    tokens = [*",\"\\\n\r\t #'", "\r\n", '""', "NA", "null"]
    tokens += ["\u00e9", "\U0001f3b5", "\ufeff", "\x00", "\u2028"]
    rng = Random(2)

    def generate_cell() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    numbers = [rng.random() * 10.0 ** (n % 40 - 20) for n in range(3000)]
    data = [
        {"a": generate_cell(), "n": n, "x": x, "b": generate_cell()}
        for n, x in enumerate(numbers)
    ]
    data.append({"a": "long " * 20_000, "n": 2**63 - 1, "x": math.inf, "b": None})
    df = create_small_dataframe(spark, data, "a string, n bigint, x double, b string")
    for _ in range(2):
        write_csv(df, tmp_path)

    expected = {d["n"]: (d["a"] or None, d["n"], d["x"], d["b"] or None) for d in data}
    assert collect_by_key(read_csv(spark, tmp_path, df.schema), "n") == expected
    stdlib_rows = [
        row
        for part in tmp_path.glob("*.csv")
        for row in csv.DictReader(part.open(newline=""))
    ]
    expected_strings = {d["n"]: (d["a"], d["b"] or "") for d in data}
    assert {
        int(row["n"]): (row["a"], row["b"]) for row in stdlib_rows
    } == expected_strings


def parse_reference_records(uploads: list[dict]) -> list[dict]:
    def parse_number(cell: str | None) -> float | None:
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell or ""
        )
        return float(cell) if is_decimal and math.isfinite(float(cell)) else None

    records = []
    for upload in uploads:
        buffer = io.StringIO(upload["csv_text"].removeprefix("\ufeff"), newline="")
        header, *lines = [line for line in csv.reader(buffer) if line] or [[]]
        for line in lines:
            if len(line) == len(header):
                cells = dict(reversed(list(zip(header, line))))
                records.append(
                    {
                        "file_id": upload["file_id"],
                        "user_id": cells.get("userId") or None,
                    }
                    | {name: parse_number(cells.get(name)) for name in FEATURES}
                    | {"churn": {0: 0, 1: 1}.get(parse_number(cells.get("churn")))}
                )
    return records


def test_non_finite_values_give_same_drift_report_for_csv_and_parquet(spark, tmp_path):
    cells = [*map(str, range(100, 140)), "inf", "-inf", "Infinity", "1e999"]
    (tmp_path / "batch.csv").write_text(
        "x,y\n" + "".join(f"{cell},NaN\n" for cell in cells)
    )
    pq.write_table(
        pa.table({"x": list(map(float, cells)), "y": [math.nan] * 44}),
        tmp_path / "batch.parquet",
    )
    baseline_df = spark.range(40).selectExpr("id AS x", "id AS y")
    csv_report_df, parquet_report_df = (
        drift_report(
            baseline_df,
            read_features(spark, tmp_path / name).selectExpr("1L AS batch_id", "*"),
        )
        for name in ("batch.csv", "batch.parquet")
    )
    assert_same_table(csv_report_df, parquet_report_df)
    assert rows(csv_report_df, "method", "drifted") == [
        ("exact", True),
        ("incomplete", False),
    ]


def test_large_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "userId,x\n" + "".join(f'"u,{n}",{n}\n' for n in range(5000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    df = read_features(session, tmp_path / "big.csv")
    assert len(df.inputFiles()) >= 4 and rows(df, "x") == [(n,) for n in range(5000)]
