"""Vectorised trie lookup of all vocabulary pieces at every position in a batch of words."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd


class PieceTrie:
    """A trie over byte strings. Node ``i + 1`` is reached by the ``i``-th edge; the root is node 0."""

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in ids:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges), np.int64)
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = list(ids.values())

    def matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece ids) for the matches within words, shortest length first."""
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, starts[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
