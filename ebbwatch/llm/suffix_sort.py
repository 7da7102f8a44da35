"""Suffix array construction by merge sort, comparing suffixes with polynomial prefix hashes.

A binary search over the prefix hashes finds the longest common prefix (LCP) of two suffixes, so each
comparison takes logarithmic time. The final order is verified against the bytes, and the sort is
retried with a different base after a hash collision.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ebbwatch.llm.arrays import positions_within_runs

PRIME = 2**31 - 1


class SuffixArray(NamedTuple):
    """Suffix indices in lexicographic order within each bucket, with their LCP array.

    ``common[i]`` is the LCP length of ``order[i]`` and the preceding suffix, or -1 for the first suffix
    in a bucket.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, grouping by bucket and the first ``length`` symbols."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


class HashedSuffixes:
    """Suffixes stored as zero-terminated rows of positive symbols, with precomputed prefix hashes."""

    def __init__(self, symbols: np.ndarray, base: int, prime: int) -> None:
        self._symbols = symbols
        self._lengths = np.count_nonzero(symbols, axis=1)
        powers = np.array(
            [pow(base, i, prime) for i in range(symbols.shape[1] - 1)], np.int64
        )
        self._hashes = np.zeros(symbols.shape, np.int32)
        self._hashes[:, 1:] = np.cumsum(symbols[:, :-1] * powers, axis=1) % prime

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, assuming no hash collisions."""
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self._hashes[left, probe] == self._hashes[right, probe], probe, lcp
            )
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to the corresponding right suffix."""
        lcp = self.common_extension(left, right)
        return self._symbols[left, lcp] <= self._symbols[right, lcp]


def sort_suffixes(
    symbols: np.ndarray, buckets: np.ndarray, prime: int = PRIME
) -> SuffixArray:
    """Stably sort the rows of ``symbols`` within each bucket, given the bucket boundaries ``buckets``."""
    bucket_positions = positions_within_runs(buckets)
    non_first_rows = np.flatnonzero(bucket_positions)
    rng = np.random.default_rng(0)
    while True:
        suffixes = HashedSuffixes(symbols, int(rng.integers(2, prime)), prime)
        order = _mergesort(suffixes, bucket_positions)
        before = order[non_first_rows - 1]
        after = order[non_first_rows]
        lcp = np.full(len(order), -1)
        lcp[non_first_rows] = suffixes.common_extension(before, after)
        if _verified(symbols[before], symbols[after], lcp[non_first_rows]):
            return SuffixArray(order, lcp)


def _mergesort(suffixes: HashedSuffixes, bucket_positions: np.ndarray) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up, binary searching the left run for each right-run element."""
    order = np.arange(len(bucket_positions))
    for level in range(int(bucket_positions.max(initial=0)).bit_length()):
        run_length = 1 << level
        right_indices = np.flatnonzero(bucket_positions & run_length)
        left_end = right_indices - bucket_positions[right_indices] % run_length
        insert_at = left_end - run_length
        for bit in reversed(range(level + 1)):
            probe = np.minimum(insert_at + (1 << bit), left_end)
            insert_at = np.where(
                suffixes.in_order(order[probe - 1], order[right_indices]),
                probe,
                insert_at,
            )
        # Left-run elements get odd sort keys; right-run elements get the even key at their insertion point.
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right_indices] = 2 * insert_at
        order = order[np.argsort(sort_keys, kind="stable")]
    return order


def _verified(before: np.ndarray, after: np.ndarray, common: np.ndarray) -> bool:
    """Return whether all adjacent suffixes are in ascending order and their hash-based LCP lengths are correct."""
    actual_lcp = ((before != after) | (before == 0)).argmax(axis=1)
    rows = np.arange(len(common))
    return np.array_equal(actual_lcp, common) and bool(
        (before[rows, common] <= after[rows, common]).all()
    )
