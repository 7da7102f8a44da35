"""Vectorised traversal of all trees in a forest for one batch of records, run inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class TreeArrays(NamedTuple):
    """Forest nodes stored as parallel arrays.

    A split's right child is stored directly after its left child. A leaf has an infinite threshold
    (``cut``) and is its own left child, so every record can take the same number of steps. The methods
    take a matrix of standardised features with one row per record.
    """

    roots: np.ndarray
    depth: int
    input_no: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def _steps(
        self, inputs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each level, yield the node, flat index of the tested input, and child per record and tree."""
        row_offsets = np.arange(0, inputs.size, inputs.shape[1])[:, None]
        node = self.roots[None, :]
        for _ in range(max(self.depth, 1)):
            flat_idx = row_offsets + self.input_no.take(node)
            child = self.left.take(node) + (inputs.take(flat_idx) > self.cut.take(node))
            yield node, flat_idx, child
            node = child

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return each record's mean leaf value across trees, as a single-column matrix."""
        *_, (_, _, leaf) = self._steps(inputs)
        return self.value.take(leaf).mean(axis=1, keepdims=True)

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return each record's probability, followed by each feature's decision-path contribution."""
        contribution_sums = np.zeros(inputs.size)
        for node, flat_idx, child in self._steps(inputs):
            delta = self.value.take(child) - self.value.take(node)
            contribution_sums += np.bincount(
                flat_idx.ravel(), delta.ravel(), inputs.size
            )
        return self._with_probability(child, contribution_sums.reshape(inputs.shape))

    def substitution_effects(
        self, inputs: np.ndarray, substitutes: np.ndarray
    ) -> np.ndarray:
        """Return each record's probability, followed by its change when each feature alone is substituted.

        A substituted value only matters from the first split where the decision path diverges, so only
        those alternative paths are traversed, rather than the whole forest once per feature.
        """
        steps = list(self._steps(inputs))
        leaf = steps[-1][2]
        effect_sums = np.zeros(inputs.size)
        diverged_by_level = []
        for level, (node, flat_idx, child) in enumerate(steps):
            alt_child = self.left.take(node) + (
                substitutes.take(flat_idx) > self.cut.take(node)
            )
            diverges = alt_child != child
            for diverged_idx in diverged_by_level:
                diverges &= diverged_idx != flat_idx
            diverged_by_level.append(np.where(diverges, flat_idx, -1))
            substituted_idx = flat_idx[diverges]
            alt_node = alt_child[diverges]
            row_offsets = substituted_idx - substituted_idx % inputs.shape[1]
            for _ in steps[level + 1 :]:
                tested_idx = row_offsets + self.input_no.take(alt_node)
                feature_values = np.where(
                    tested_idx == substituted_idx,
                    substitutes.take(tested_idx),
                    inputs.take(tested_idx),
                )
                alt_node = self.left.take(alt_node) + (
                    feature_values > self.cut.take(alt_node)
                )
            delta = self.value.take(alt_node) - self.value.take(leaf[diverges])
            effect_sums += np.bincount(substituted_idx, delta, inputs.size)
        return self._with_probability(leaf, effect_sums.reshape(inputs.shape))

    def sweep(
        self, inputs: np.ndarray, feature_idx: int, values: np.ndarray
    ) -> np.ndarray:
        """Return each record's sum of leaf values with one feature set to each of the ascending ``values``.

        Each traversal tracks a range of values and branches when a split on that feature divides the range.
        """
        n_records, width = len(inputs), len(values) + 1
        split_positions = np.searchsorted(values, self.cut, side="right")
        record_idx, node = np.repeat(np.arange(n_records), len(self.roots)), np.tile(
            self.roots, n_records
        )
        low, high = np.zeros_like(node), np.full_like(node, len(values))
        for _ in range(self.depth):
            split_feature = self.input_no.take(node)
            split_pos = split_positions.take(node)
            left = self.left.take(node)
            is_swept = split_feature == feature_idx
            node = left + np.where(
                is_swept,
                low >= split_pos,
                inputs[record_idx, split_feature] > self.cut.take(node),
            )
            branch_idx = np.flatnonzero(
                is_swept & (low < split_pos) & (split_pos < high)
            )
            record_idx, node = np.append(record_idx, record_idx[branch_idx]), np.append(
                node, left[branch_idx] + 1
            )
            low, high = np.append(low, split_pos[branch_idx]), np.append(
                high, high[branch_idx]
            )
            high[branch_idx] = split_pos[branch_idx]
        leaf_values = self.value.take(node)
        increments, decrements = (
            np.bincount(record_idx * width + bound, leaf_values, n_records * width)
            for bound in (low, high)
        )
        return (
            (increments - decrements).reshape(n_records, width).cumsum(axis=1)[:, :-1]
        )

    def _with_probability(self, leaf: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.value.take(leaf).mean(axis=1), sums / len(self.roots)]
        )
