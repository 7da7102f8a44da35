"""Tests for two-sample Kolmogorov-Smirnov p-values, checked against exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, combinations
from math import comb

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.functions.kolmogorov import asymptotic_p_value, lattice_path_p_value


def p_value_by_enumeration(gap: int, n: int, m: int) -> Fraction:
    orderings = [set(ranks) for ranks in combinations(range(n + m), n)]
    paths = (
        accumulate(m if rank in first_ranks else -n for rank in range(n + m))
        for first_ranks in orderings
    )
    return Fraction(sum(max(map(abs, path)) >= gap for path in paths), len(orderings))


def p_value_by_path_counting(gap: int, n: int, m: int) -> Fraction:
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (path_counts[j] + (path_counts[j - 1] if j else 0)) * (
                abs(i * m - j * n) < gap
            )
    return 1 - Fraction(path_counts[m], comb(n + m, n))


@settings(deadline=None, database=None)
@given(st.integers(1, 6), st.integers(1, 7), st.data())
def test_small_samples_match_exhaustive_enumeration(n, m, data):
    gap = data.draw(st.integers(0, n * m))
    expected = float(p_value_by_enumeration(gap, n, m))
    assert lattice_path_p_value(gap / (n * m), n, m) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "gap, n, m", [(40_000, 1200, 450), (21_000, 10_000, 3), (90_001, 701, 997)]
)
def test_larger_samples_match_exact_path_counts(gap, n, m):
    expected = float(p_value_by_path_counting(gap, n, m))
    assert lattice_path_p_value(gap / (n * m), n, m) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("steps", [40, 192, 350, 700])
def test_largest_samples_match_reflection_formula(steps):
    n = 10_000
    n_crossing_paths = 2 * sum(
        (-1) ** (k - 1) * comb(2 * n, n - k * steps) for k in range(1, n // steps + 1)
    )
    assert lattice_path_p_value(steps / n, n, n) == pytest.approx(
        n_crossing_paths / comb(2 * n, n), abs=1e-9
    )


def test_p_value_at_five_percent_boundary_has_no_rounding_error():
    assert lattice_path_p_value(1.0, 39, 1) == 0.05


@pytest.mark.parametrize(
    "distance, n, m, expected",
    [(0, 5, 5, 1), (1, 5, 5, 0.013476), (0.8, 5, 5, 0.081519), (0.5, 4, 4, 0.699374)],
)
def test_asymptotic_p_value_matches_known_values(spark, distance, n, m, expected):
    p_value = spark.sql(
        f"SELECT {asymptotic_p_value(f'{distance}D', str(n), str(m))}"
    ).first()[0]
    assert p_value == pytest.approx(expected, abs=1e-6)
