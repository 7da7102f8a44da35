"""Finiteness checks, safe division and strict numeric parsing."""

from __future__ import annotations

from collections.abc import Iterable

from ebbwatch.functions.sql import literal, quoted

# Spark's casts also accept padding, 'NaN', 'Infinity', '1d' and hexadecimal, so validate with a regex first.
_INTEGER = literal(r"^[+-]?\d++\z")
_DECIMAL = literal(r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z")
_NOT_FINITE = literal(r"(?i)^(?:[+-]?inf(?:inity)?|nan)\z")
_SHORT_EXPONENT_DECIMAL = literal(
    r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,2})?\z"
)


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. The result is never null."""
    return f"(abs(double({value})) < double('Infinity') IS TRUE)"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all the given columns are finite."""
    # Use one predicate per column. With a single predicate over all columns, Catalyst would infer a
    # constraint for every subset that a later projection aliases.
    return "(" + " AND ".join(is_finite(quoted(name)) for name in columns) + ")"


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    # Modulo infinity returns the value if it is finite and NaN otherwise, and evaluates it only once.
    return f"nanvl(double({value}) % double('Infinity'), NULL)"


def to_double_array(columns: Iterable[str]) -> str:
    """Combine the given columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"


def divide_or_zero(dividend: str, divisor: str) -> str:
    """Return the quotient, or 0 if it is undefined."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def round_to_nine_decimals(fraction: str) -> str:
    """Round a fraction to nine decimals, so that floating-point summation order cannot break ties."""
    return f"(floor({fraction} * 1e9D + 0.5D) / 1e9D)"


def to_binary_label(number: str) -> str:
    """Convert the number to a 0/1 label. Any other value becomes null."""
    return f"CASE {number} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def parse_double(text: str) -> str:
    """Parse a finite decimal number with an optional exponent. Invalid input returns null."""
    return finite_or_null(
        f"if({text} RLIKE {_DECIMAL}, try_cast({text} AS double), NULL)"
    )


def parse_double_allow_non_finite(text: str) -> str:
    """Like ``parse_double``, but also accepts overflows, 'inf', 'Infinity' and 'NaN' (case-insensitive)."""
    return f"if({text} RLIKE {_DECIMAL} OR {text} RLIKE {_NOT_FINITE}, try_cast({text} AS double), NULL)"


def is_integer(text: str) -> str:
    """Check whether the text contains only digits, with an optional sign."""
    return f"({text} RLIKE {_INTEGER})"


def parse_integral(text: str, data_type: str) -> str:
    """Parse a whole number ('12', '12.0', '1.2e1') as ``data_type``, or null if invalid or out of range."""
    decimal_value = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE
        WHEN {is_integer(text)} THEN try_cast({text} AS {data_type})
        WHEN {text} RLIKE {_SHORT_EXPONENT_DECIMAL} AND {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS {data_type})
    END"""
