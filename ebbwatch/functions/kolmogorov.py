"""Two-sided p-values for the two-sample Kolmogorov-Smirnov test, from the KS distance and sample sizes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum sample size for the exact p-value; larger samples use the asymptotic series.
EXACT_LIMIT = 10_000

# Asymptotic critical value of the scaled distance at the 5% significance level.
CRITICAL_VALUE_5_PERCENT = 1.3581

# Above the maximum scaled distance the p-value is below 1e-21; below the minimum the series sums to 1.
_MAX_SCALED_DISTANCE = 5
_MIN_SCALED_DISTANCE = 0.2
_SERIES_TERMS = 100


def scaled_distance(distance: str, n: str, m: str) -> str:
    """Scale the distance by ``sqrt(nm / (n + m))``, making its distribution independent of sample size."""
    return f"({distance} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"


def asymptotic_p_value(distance: str, n: str, m: str) -> str:
    """Compute the large-sample p-value (Smirnov, 1948)."""
    scaled = scaled_distance(distance, n, m)
    series = f"""aggregate(sequence(1, {_SERIES_TERMS}), 0D,
        (total, k) -> total + if(k % 2 = 1, 2, -2) * exp(-2 * pow(k * {scaled}, 2)))"""
    return (
        f"if({scaled} < {_MIN_SCALED_DISTANCE}D, 1D, greatest(0D, least(1D, {series})))"
    )


def lattice_path_p_value(distance: float, n: int, m: int) -> float:
    """Compute the exact p-value: the fraction of orderings of n and m untied values with at least this distance.

    Each ordering is a path through an n by m lattice (Hodges, 1958). Paths that stay strictly inside
    the band around the diagonal are counted row by row, where each row is the cumulative sum of the
    previous one. Counts are rescaled after each row to avoid floating-point overflow.
    """
    n_rows, n_cols = sorted((n, m))
    band_limit = round(distance * n_rows * n_cols)
    if band_limit == 0:
        return 1.0
    if distance * math.sqrt(n * m / (n + m)) > _MAX_SCALED_DISTANCE:
        return 0.0
    path_counts = np.zeros(n_cols + 1)
    path_counts[0] = 1.0
    log2_scale = 0
    for row in range(n_rows + 1):
        first_col = max(0, (row * n_cols - band_limit) // n_rows + 1)
        last_col = min(n_cols, (row * n_cols + band_limit - 1) // n_rows)
        band = path_counts[first_col : last_col + 1]
        np.cumsum(band, out=band)
        if not len(band) or not band[-1]:
            return 1.0
        exponent = math.frexp(band[-1])[1] - 900
        np.ldexp(band, -exponent, out=band)
        log2_scale += exponent
    log2_prob_inside = (
        math.log2(path_counts[n_cols]) + log2_scale - math.log2(math.comb(n + m, n))
    )
    # Round to ten decimals so floating-point error cannot push a p-value of exactly 0.05 below the threshold.
    return round(max(0.0, 1 - 2**log2_prob_inside), 10)


def exact_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Apply ``lattice_path_p_value`` as an Arrow UDF, one test per row. A null distance returns null."""

    def compute_p_values(
        distances: pa.Array, n_sizes: pa.Array, m_sizes: pa.Array
    ) -> pa.Array:
        tests = zip(distances.to_pylist(), n_sizes.to_pylist(), m_sizes.to_pylist())
        p_values = [
            None if test[0] is None else lattice_path_p_value(*test) for test in tests
        ]
        return pa.array(p_values, pa.float64())

    return F.arrow_udf(compute_p_values, "double")(distance, n, m)
