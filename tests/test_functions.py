"""Tests for scalar expressions, checked against Python's string, number, date and JSON handling."""

from __future__ import annotations

import json
import math
import sys
from random import Random

import pytest

from ebbwatch.functions import numbers, text, time
from ebbwatch.functions.json import parse_json_fields, parse_json_map, tag_strings
from ebbwatch.functions.sql import fingerprint, literal, named_columns
from ebbwatch.runtime import create_small_dataframe
from tests.support import to_epoch_ms


def evaluate(spark, expression: str, values: list, data_type: str = "string") -> list:
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def check(spark, expression: str, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def test_strip_whitespace_matches_python_strip(spark):
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    padded = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)]
    assert evaluate(spark, text.strip_whitespace("x"), padded) == [
        value.strip() for value in padded
    ]


def test_normalize_text_lowercases_only_ascii_letters(spark):
    cases = {" Thumbs\u3000Up\n": "thumbsup", "\u00c4B": "\u00c4b", "": "", None: None}
    check(spark, text.normalize_text("x"), cases)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.master}", "a\nb", 0.1 + 0.2, -1e-300, -7]
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), ["any"]) == [value]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "12": 12.0,
        "-1.5e2": -150.0,
        ".5": 0.5,
        "+3.": 3.0,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "1,5",
        "NA",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "\u0661",
        None,
    ]
    check(spark, numbers.parse_double("x"), valid | dict.fromkeys(invalid))


def test_parse_integral_accepts_only_integers_in_range(spark):
    valid = {"200": 200, "200.0": 200, "2e2": 200, "-2147483648": -(2**31)}
    invalid = ["200.5", "2147483648", "1e40", "1e-999999999", "OK"]
    check(spark, numbers.parse_integral("x", "int"), valid | dict.fromkeys(invalid))
    check(
        spark,
        numbers.parse_integral("x", "bigint"),
        {"9007199254740993.0": 2**53 + 1, str(2**63): None},
    )


def test_finite_checks_never_return_null(spark):
    values = [1e308, -2.0, math.inf, -math.inf, math.nan, None]
    for condition in (numbers.is_finite("x"), numbers.all_finite(["x", "x"])):
        assert evaluate(spark, condition, values, "double") == [
            True,
            True,
            False,
            False,
            False,
            False,
        ]


def test_iso_timestamps_without_offset_default_to_utc(spark):
    valid = {
        "2025-03-09T02:30:00": to_epoch_ms("2025-03-09T02:30"),
        "2025-03-09T02:30:00.1239Z": to_epoch_ms("2025-03-09T02:30:00.123"),
        "2025-03-09T02:30:00+03:00": to_epoch_ms("2025-03-08T23:30"),
        "2025-03-09T02:30:00,5-0330": to_epoch_ms("2025-03-09T06:00:00.5"),
        "2025-03-09T02:30": to_epoch_ms("2025-03-09T02:30"),
        "2025-03-09T02:30+01": to_epoch_ms("2025-03-09T01:30"),
    }
    invalid = ["2025-02-30T00:00:00Z", "2025-03-09T25:00:00", "2025", "now", ""]
    check(spark, time.parse_iso_milliseconds("x"), valid | dict.fromkeys(invalid))


def test_weeks_run_from_monday_to_sunday(spark):
    monday = to_epoch_ms("2025-02-03")
    cases = {
        monday: monday,
        monday - 1: monday - time.WEEK_MS,
        0: to_epoch_ms("1969-12-29"),
    }
    check(spark, time.week_start(time.epoch_week("x")), cases, "bigint")


def test_fingerprints_distinguish_null_positions(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in pairs], "a string, b string"
    )
    assert df.select(
        *named_columns(**fingerprint(df, ["a", "b"]))
    ).distinct().count() == len(pairs)


def is_single_json_object(line: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_json_object_validation_matches_strict_parser(spark):
    # Fuzz the parsers with synthetic lines, intentionally corrupted at random positions.
    valid_json = r'{"a": [1, {"b": null}], "c": "x\"\\\u00e9", "d": -1.5e3, "e": true}'
    fragments = [
        *"{}[]\",:\\' \t\n0-.e",
        "",
        "NaN",
        "null",
        "/**/",
        ',{"_end":"1"}]',
        "]",
        "\x01",
    ]
    rng = Random(3)
    lines = [
        valid_json,
        "{}",
        " {} ",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_end":null}]',
        '""',
    ]
    for _ in range(4000):
        start = rng.randrange(len(valid_json) + 1)
        lines.append(
            valid_json[:start]
            + rng.choice(fragments)
            + valid_json[start + rng.choice([0, 1, 1, 99]) :]
        )
    expected = [is_single_json_object(line) for line in lines]
    assert 100 < sum(expected) < 3900
    struct_exprs = [
        parse_json_fields("x", {"c": "c"}),
        parse_json_fields(tag_strings("x"), {"a": "sa"}),
    ]
    for parse_expr in (parse_json_map("x"), *struct_exprs):
        actual = evaluate(spark, f"{parse_expr} IS NOT NULL", lines)
        assert [
            line
            for line, is_parsed, is_valid in zip(lines, actual, expected)
            if is_parsed != is_valid
        ] == []
