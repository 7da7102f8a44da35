"""Exact top-k maximum inner product search, based on Li et al. (2017).

Vectors are rotated onto the singular vectors of the candidates, which concentrates most of their norm
in the leading components. Candidates are scanned by descending norm. A query terminates early once its
norm times the candidate's falls below its k-th best score. Until then, a candidate is scored only if the
partial product over the leading components, plus the Cauchy-Schwarz bound on the rest, reaches that score.

Queries and candidates are both partitioned into blocks, and each task searches one pair of blocks (a
tile), so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import positions_within_runs, find_run_bounds
from ebbwatch.llm.tables import get_shuffle_partitions, materialize

# Target number of vector components per block.
BLOCK_VALUES = 2**20

# Fraction of the candidates' squared norm captured by the leading components.
_HEAD_ENERGY = 0.85
_CANDIDATES_PER_BATCH = 512
_QUERIES_PER_BATCH = 1024
_PRODUCTS_PER_BATCH = 2**21

# Relative tolerance added to the bounds, well above the rounding error of the rotation.
_BOUND_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if a component is null or not finite, or if the scaled norm exceeds 2**31, in which case
    scores could overflow.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(squared_norm <= 2.0**62, F.transform(scaled, lambda x: F.floor(x)))


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and an integer array ``vector``; rows where either is null are dropped.
    A query never matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded.
    Rows that share an id are deduplicated, keeping the best score. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    queries, candidates = (
        materialize(
            side.select(
                F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
            ).dropna()
        )
        for side in (queries, candidates)
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        side.agg(F.count("*"), F.max(F.size("vector"))).first()
        for side in (queries, candidates)
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    tile_search = TileSearch(*_compute_principal_axes(candidates, dim), k)
    row_counts = {"query_block": n_queries, "candidate_block": n_candidates}
    grid = {
        axis: max(1, math.ceil(n * dim / block_values))
        for axis, n in row_counts.items()
    }
    top_k_per_tile = (
        _replicate_to_tiles(queries, "query_block", grid)
        .cogroup(_replicate_to_tiles(candidates, "candidate_block", grid))
        .applyInArrow(
            lambda left, right: tile_search.run(left, right),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_k_per_tile.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class ProjectedVectors:
    """Vectors with their leading rotated components and upper bounds on their full and residual norms."""

    ids: np.ndarray
    exact: np.ndarray
    head: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> ProjectedVectors:
        return ProjectedVectors(
            self.ids[rows],
            self.exact[rows],
            self.head[rows],
            self.length[rows],
            self.rest[rows],
        )


class TopKBuffer:
    """The running top ``k`` distinct candidates for each query id, as rows of (query, id, score)."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.rows = np.empty((0, 3), np.int64)
        self._k = k
        self._query_ids = np.unique(query_ids)
        self._last_id, self._last_score = np.full((2, len(self._query_ids)), _NO_SCORE)

    def thresholds(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's top ``k``."""
        return self._last_score[np.searchsorted(self._query_ids, query_ids)]

    def needed(self, query_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the threshold per query and candidate, plus one where the candidate would lose a tie."""
        query_idx = np.searchsorted(self._query_ids, query_ids)
        return self._last_score[query_idx, None] + (
            ids > self._last_id[query_idx, None]
        )

    def offer(self, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the buffer, deduplicate them and keep the top ``k`` per query."""
        new_rows = np.stack([query_ids, ids, scores], axis=1)[
            scores >= self.thresholds(query_ids)
        ]
        rows = np.concatenate([self.rows, new_rows])
        rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]
        rows = np.delete(
            rows,
            np.flatnonzero((rows[1:, :2] == rows[:-1, :2]).all(axis=1)) + 1,
            axis=0,
        )
        rows = rows[np.lexsort((-rows[:, 2], rows[:, 0]))]
        ranks = positions_within_runs(find_run_bounds(rows[:, 0]))
        self.rows, kth_rows = rows[ranks < self._k], rows[ranks == self._k - 1]
        query_idx = np.searchsorted(self._query_ids, kth_rows[:, 0])
        self._last_id[query_idx], self._last_score[query_idx] = (
            kth_rows[:, 1],
            kth_rows[:, 2],
        )


@dataclass(frozen=True)
class TileSearch:
    """Top-k search of one query block against one candidate block."""

    axes: np.ndarray
    n_head: int
    k: int

    def run(self, query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        """Return the top ``k`` candidates for each query, in no particular order."""
        queries, candidates = self._rotated(
            query_rows.sort_by("vec_id")
        ), self._rotated(candidate_rows)
        candidates = candidates[np.argsort(-candidates.length)]
        split_points = np.searchsorted(
            queries.ids, queries.ids[_QUERIES_PER_BATCH::_QUERIES_PER_BATCH]
        )
        batches = np.split(np.arange(len(queries.ids)), split_points)
        results = np.concatenate(
            [self._scan(queries[rows], candidates) for rows in batches]
        )
        return pa.table(list(results.T), ["query_id", "vec_id", "score"])

    def _scan(
        self, queries: ProjectedVectors, candidates: ProjectedVectors
    ) -> np.ndarray:
        top_k = TopKBuffer(queries.ids, self.k)
        for start in range(0, len(candidates.ids), _CANDIDATES_PER_BATCH):
            chunk = candidates[start : start + _CANDIDATES_PER_BATCH]
            queries = queries[
                queries.length * chunk.length[0] >= top_k.thresholds(queries.ids)
            ]
            if not len(queries.ids):
                break
            upper_bounds = queries.head @ chunk.head.T + np.outer(
                queries.rest, chunk.rest
            )
            upper_bounds += _BOUND_TOLERANCE * queries.length[:, None] * chunk.length[0]
            may_qualify = upper_bounds >= top_k.needed(queries.ids, chunk.ids)
            left, right = np.nonzero(may_qualify & (queries.ids[:, None] != chunk.ids))
            top_k.offer(
                queries.ids[left],
                chunk.ids[right],
                _scores(queries, left, chunk, right),
            )
        return top_k.rows

    def _rotated(self, rows: pa.Table) -> ProjectedVectors:
        matrix = _to_matrix(rows["vector"], len(self.axes))
        rotated = matrix @ self.axes
        norm, tail_norm = (
            np.linalg.norm(rotated[:, i:], axis=1) * (1 + _BOUND_TOLERANCE)
            for i in (0, self.n_head)
        )
        return ProjectedVectors(
            rows["vec_id"].to_numpy(),
            matrix,
            rotated[:, : self.n_head],
            norm,
            tail_norm,
        )


def _replicate_to_tiles(
    side: DataFrame, partition_axis: str, grid: Mapping[str, int]
) -> GroupedData:
    """Hash-partition rows into blocks along ``partition_axis`` and replicate them along the other axis."""
    for axis, n_blocks in grid.items():
        hash_block = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
        all_blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
        side = side.withColumn(
            axis, hash_block if axis == partition_axis else F.explode(all_blocks)
        )
    return side.repartition(get_shuffle_partitions(side.sparkSession), *grid).groupBy(
        *grid
    )


def _scores(
    queries: ProjectedVectors,
    left: np.ndarray,
    candidates: ProjectedVectors,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner products of the pairs indexed by ``left`` and ``right``."""
    n_batches = 1 + len(left) * queries.exact.shape[1] // _PRODUCTS_PER_BATCH
    batches = zip(np.array_split(left, n_batches), np.array_split(right, n_batches))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries.exact[a], candidates.exact[b])
            for a, b in batches
        ]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


def _compute_principal_axes(candidates: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, via the Gram matrix, and the number of leading axes."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, total double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((dim, dim))
    gram.ravel()[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    axes, energy, _ = np.linalg.svd(gram)
    return (
        axes,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
    )
