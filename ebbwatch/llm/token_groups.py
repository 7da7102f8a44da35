"""A token-group matrix for exact Jaccard set similarity joins (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its tokens:
its column of the matrix. A set's overlap with that union is an upper bound on its overlap with every
member, so members are compared only with the sets whose bound reaches the threshold. The rows of the
matrix, restricted to each set's rarest tokens (prefix filtering), determine the candidate group pairs.

Each set is a row of ``node``, ``size`` and ``tokens``. ``tokens`` holds only the tokens shared with
another set, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import lengths_to_bounds, owners
from ebbwatch.llm.tables import materialize

_TOKENS_PER_BATCH = 2**13


class MemberSets(NamedTuple):
    """Sets in columnar form, with a flat token array and the index of the set that owns each token."""

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> MemberSets:
        """Unpack the members of a group from an Arrow struct array."""
        nodes, sizes, tokens = map(sets.field, ("node", "size", "tokens"))
        set_indices = owners(lengths_to_bounds(tokens.value_lengths().to_numpy()))
        return cls(
            nodes.to_numpy(), sizes.to_numpy(), tokens.flatten().to_numpy(), set_indices
        )


class GroupComparison(NamedTuple):
    """Overlaps and links between a group pair's qualifying queries (rows) and members (columns)."""

    queries: np.ndarray
    members: np.ndarray
    common: np.ndarray
    linked: np.ndarray


def build_groups(sets: DataFrame) -> DataFrame:
    """Aggregate sets into one row per ``group_key`` and ``hub``, with the members and their token union.

    All sets with the same non-null ``hub`` are known to be linked to that node. Their groups form one
    cluster (the ``clan`` column), within which comparisons are skipped. Any other group is its own cluster.
    """
    groups = sets.groupBy("group_key", "hub").agg(
        F.min("node").alias("group"),
        F.collect_list(F.struct("node", "size", "tokens")).alias("members"),
    )
    return groups.select(
        "group",
        "hub",
        F.coalesce("hub", "group").alias("clan"),
        F.size("members").alias("n_members"),
        "members",
        F.sort_array(F.array_distinct(F.flatten("members.tokens"))).alias(
            "token_union"
        ),
    )


def find_all_links(groups: DataFrame, percent: int) -> DataFrame:
    """Return each linked pair of nodes once, as ``left``, ``right`` and their overlap size ``n_common``."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in _compare_with_members(batch, percent):
                is_member = np.isin(result.queries, result.members)
                is_redundant = is_member[:, None] & (
                    result.queries[:, None] >= result.members
                )
                rows, columns = np.nonzero(result.linked & ~is_redundant)
                links = [
                    result.queries[rows],
                    result.members[columns],
                    result.common[rows, columns],
                ]
                yield pa.record_batch(links, ["left", "right", "n_common"])

    return _meetings(groups, percent).mapInArrow(
        emit_pairs, "left long, right long, n_common long"
    )


def find_spanning_links(groups: DataFrame, percent: int) -> DataFrame:
    """Return edges with the same connected components as the links, at most one per node and group pair."""

    def emit_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                np.empty((2, 0), np.int64),
                *map(_build_star_edges, _compare_with_members(batch, percent)),
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "smallest"]
            )

    hub_edges = groups.dropna(subset="hub").select(F.explode("members.node"), "hub")
    return (
        _meetings(groups, percent)
        .mapInArrow(emit_star_edges, "node long, smallest long")
        .union(hub_edges)
    )


def _find_candidate_cluster_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Find the cluster pairs that may contain a link, using prefix and positional filtering.

    Two sets can overlap only from their rarest shared token onwards, which gives an upper bound
    (``reach``) on the size of a matching set. Only a short prefix of a set's tokens allows any match, and
    an even shorter one allows a match of its own size, as the smaller set of a pair requires. A common
    passage that makes up too little of each set therefore generates no candidate pairs.
    """
    prefix_length = f"size(tokens) - (size * {percent} + 99) div 100 + 1"
    prefixes = groups.selectExpr("clan", "inline(members)").selectExpr(
        "clan",
        "size",
        "size(tokens) AS n_shared",
        f"posexplode(slice(tokens, 1, {prefix_length})) AS (at, token)",
    )
    reach = F.expr(f"bigint(n_shared - at) * {100 + percent} div {percent} - size")
    index = materialize(
        prefixes.groupBy("token", "clan").agg(
            F.min("size").alias("size"), F.max(reach).alias("reach")
        )
    )
    smaller_side = index.filter("reach >= size").toDF(
        "token", "other_clan", "other_size", "other_reach"
    )
    return (
        index.join(smaller_side, "token")
        .filter("clan != other_clan AND reach >= other_size AND other_reach >= size")
        .selectExpr(
            "least(clan, other_clan) AS clan",
            "greatest(clan, other_clan) AS other_clan",
        )
        .distinct()
    )


def _meetings(groups: DataFrame, percent: int) -> DataFrame:
    """Return the group pairs that may contain a link, with the smaller group's members as ``queries``."""
    cluster_groups = groups.select("clan", F.struct("n_members", "group").alias("one"))
    cross_pairs = (
        _find_candidate_cluster_pairs(groups, percent)
        .join(cluster_groups, "clan")
        .join(cluster_groups.toDF("other_clan", "other"), "other_clan")
        .selectExpr(
            "least(one, other).group AS visitor", "greatest(one, other).group AS group"
        )
    )
    self_pairs = groups.filter("hub IS NULL AND n_members > 1").select("group", "group")
    query_groups = groups.select("group", "members").toDF("visitor", "queries")
    group_pairs = (
        cross_pairs.union(self_pairs)
        .join(query_groups, "visitor")
        .join(groups, "group")
    )
    return group_pairs.select("queries", "token_union", "members")


def _compare_with_members(
    group_pairs: pa.RecordBatch, percent: int
) -> Iterator[GroupComparison]:
    """Prune queries by their overlap with the group's token union, then compare the rest with its members."""
    for query_sets, token_union, member_sets in zip(*group_pairs.columns):
        queries = MemberSets.of(query_sets.values)
        union = token_union.values.to_numpy()
        columns = np.minimum(np.searchsorted(union, queries.tokens), len(union) - 1)
        in_union = union[columns] == queries.tokens
        upper_bound = np.bincount(
            queries.owners[in_union], minlength=len(queries.nodes)
        )
        qualifies = 100 * upper_bound >= percent * queries.sizes
        if not qualifies.any():
            continue
        members = MemberSets.of(member_sets.values)
        token_mask = in_union & qualifies[queries.owners]
        query_coords = (
            np.cumsum(qualifies)[queries.owners[token_mask]] - 1,
            columns[token_mask],
        )
        overlaps = _count_overlaps(
            query_coords,
            (members.owners, np.searchsorted(union, members.tokens)),
            len(union),
        )
        union_sizes = queries.sizes[qualifies, None] + members.sizes - overlaps
        yield GroupComparison(
            queries.nodes[qualifies],
            members.nodes,
            overlaps,
            100 * overlaps >= percent * union_sizes,
        )


def _count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], n_columns: int
) -> np.ndarray:
    """Count the shared columns of every row pair of two binary matrices in COO (rows, columns) format."""

    def to_dense_block(rows: np.ndarray, columns: np.ndarray, start: int) -> np.ndarray:
        matrix = np.zeros(
            (rows[-1] + 1, min(_TOKENS_PER_BATCH, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _TOKENS_PER_BATCH)
        matrix[rows[in_block], columns[in_block] - start] = 1
        return matrix

    starts = range(0, n_columns, _TOKENS_PER_BATCH)
    return sum(
        (to_dense_block(*left, start) @ to_dense_block(*right, start).T).astype(
            np.int64
        )
        for start in starts
    )


def _build_star_edges(opened: GroupComparison) -> np.ndarray:
    """Link each node to the smallest node of its connected component within one group comparison."""
    row_labels = opened.queries
    col_labels = opened.members
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            row_labels, np.where(opened.linked, col_labels, sentinel).min(axis=1)
        )
        new_col_labels = np.minimum(
            col_labels,
            np.where(opened.linked, row_labels[:, None], sentinel).min(axis=0),
        )
        if np.array_equal(new_col_labels, col_labels):
            edges = np.stack(
                [
                    np.append(opened.queries, opened.members),
                    np.append(row_labels, col_labels),
                ]
            )
            return edges[:, edges[0] != edges[1]]
        col_labels = new_col_labels
