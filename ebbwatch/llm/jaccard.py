"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on it.

Each document is represented by its set of distinct ``shingle_words``-word shingles, with A-Z
lower-cased. A shorter text produces a single shingle. Null text or text without words produces an
empty set and never matches. Shingles are compared by their 64-bit hashes.

Document frequencies are first computed for all shingles in the corpus. Documents with too few shared
shingles to reach the threshold are pruned. The rest are deduplicated to one representative per
distinct set, and the representatives are compared using a token-group matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import token_groups
from ebbwatch.llm.arrays import (
    lengths_to_bounds,
    extend_hash,
    positions_within_runs,
    owners,
    count_unique,
)
from ebbwatch.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from ebbwatch.llm.components import roots
from ebbwatch.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    materialize,
    materialize_with_cleanup,
)

_SHINGLE_SETS_SCHEMA = (
    f"node long, doc_id long, key {DOCUMENT_KEY_TYPE}, size long, "
    "fingerprint binary, family long, typicality double, tokens array<long>"
)

# Each set uses at least 1 / _MAX_GROUP_MEMBERS of a group's capacity, which limits the member count
# as well as the token count.
_MAX_GROUP_MEMBERS = 512


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Join settings. Two documents match if their Jaccard similarity is at least ``percent`` percent.

    ``group_tokens`` and ``block_bytes`` control task size and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    group_tokens: int = 2**17
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "use shingles of at least one word, and a percentage from 1 to 100"
            )


class SimilarityJoinResult(NamedTuple):
    """Matching set ``pairs`` (left_id, right_id, similarity) and each set's ``members`` (doc_id, set_id)."""

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets. Each set is identified by its smallest ``doc_id``."""
    shingle_sets = _build_shingle_sets(docs, settings)
    distinct_sets = _deduplicate_sets(shingle_sets)
    grouped_sets = _with_group_keys(shingle_sets, distinct_sets, settings).withColumn(
        "hub", F.lit(None).cast("long")
    )
    groups = materialize(token_groups.build_groups(grouped_sets))
    links = token_groups.find_all_links(groups, settings.percent)
    set_lookup = distinct_sets.select("node", "set_id", "size")
    for side in ("left", "right"):
        links = links.join(set_lookup.toDF(side, f"{side}_id", f"{side}_size"), side)
    pairs = links.select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        F.expr("n_common / (left_size + right_size - n_common)").alias("similarity"),
    )
    singletons = shingle_sets.filter("fingerprint IS NULL").select("doc_id", "doc_id")
    return SimilarityJoinResult(
        pairs,
        shingle_sets.join(distinct_sets, "fingerprint")
        .select("doc_id", "set_id")
        .union(singletons),
    )


def assign_components(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Rows are matched on text only, even if their ids are duplicated or null. ``component_id`` is null only
    if every id in the component is null. The similarity threshold is inclusive. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Among duplicate rows, any one is kept."""
    representative_keys = (
        _compute_components(docs, settings).filter("is_first").select("key")
    )
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys.distinct(), "key")
        .select("document.*")
    )


def _compute_components(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    def build() -> DataFrame:
        shingle_sets = _build_shingle_sets(docs, settings)
        distinct_sets = _deduplicate_sets(shingle_sets)
        grouped_sets = _with_hubs(
            _with_group_keys(shingle_sets, distinct_sets, settings), settings.percent
        )
        groups = materialize(token_groups.build_groups(grouped_sets))
        node_roots = roots(token_groups.find_spanning_links(groups, settings.percent))
        set_roots = distinct_sets.join(node_roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        return _with_component_ids(
            shingle_sets, set_roots.select("fingerprint", "root")
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _with_component_ids(shingle_sets: DataFrame, set_roots: DataFrame) -> DataFrame:
    """Label each document with its component's smallest id and flag the component's representative."""
    candidates = shingle_sets.join(set_roots, "fingerprint")
    first_key = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "key"))["key"]
    labels = candidates.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), first_key.alias("first")
    )
    labeled_docs = candidates.join(materialize(labels), "root").selectExpr(
        "doc_id", "key", "size AS n_shingles", "component_id", "key = first AS is_first"
    )
    singletons = shingle_sets.filter("fingerprint IS NULL")
    return labeled_docs.union(
        singletons.select("doc_id", "key", "size", "doc_id", F.lit(True))
    )


def _build_shingle_sets(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Build one shingle set row per document. The last four columns are null for pruned documents."""

    def count_document_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, shingle_ids = _extract_shingles(block, settings.shingle_words)
        return hashes, np.bincount(shingle_ids)

    def build() -> DataFrame:
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), document_key().alias("key"), "text"
        )
        corpus = BlockedCorpus(keyed_docs, settings.block_bytes)
        doc_freqs = corpus.count(count_document_frequencies)
        return corpus.map(
            lambda block, counts: _build_block_sets(block, counts, settings),
            _SHINGLE_SETS_SCHEMA,
            doc_freqs,
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _extract_shingles(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its distinct (document index, shingle id) pairs."""
    n_words = np.diff(block.bounds) - 1
    shingle_bounds = lengths_to_bounds(
        np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    )
    doc_indices = owners(shingle_bounds)
    starts = block.bounds[doc_indices] + positions_within_runs(shingle_bounds)
    ends = block.bounds[doc_indices + 1] - 1
    word_hashes = block.hashes[block.ids]
    hashes = word_hashes[starts]
    for offset in range(1, shingle_words):
        # Texts shorter than one shingle are padded with their end token.
        hashes = extend_hash(hashes, word_hashes[np.minimum(starts + offset, ends)])
    distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    pairs, _ = count_unique(doc_indices << 32 | shingle_ids)
    return distinct_hashes, pairs >> 32, pairs & (2**32 - 1)


def _build_block_sets(
    block: Block, doc_freqs: np.ndarray, settings: SimilarityJoinSettings
) -> pa.Table:
    """Build a block's shingle sets, given the corpus-wide document frequency of each shingle.

    A set's ``family`` is the minimum hash of its mid-frequency shingles. This excludes both boilerplate
    and coincidental matches, so near-duplicates usually share the same family.
    """
    hashes, doc_indices, shingle_ids = _extract_shingles(block, settings.shingle_words)
    n_rows = len(block.rows)
    sizes = np.bincount(doc_indices, minlength=n_rows)
    n_shared = np.bincount(doc_indices[doc_freqs[shingle_ids] > 1], minlength=n_rows)
    bounds = lengths_to_bounds(sizes)
    fingerprints, families, typicalities, tokens = ([None] * n_rows for _ in range(4))
    for row in np.flatnonzero(
        (sizes > 0) & (100 * n_shared >= settings.percent * sizes)
    ).tolist():
        row_shingle_ids = shingle_ids[bounds[row] : bounds[row + 1]]
        row_shingle_ids = row_shingle_ids[
            np.argsort(doc_freqs[row_shingle_ids], kind="stable")
        ]
        shingles = hashes[row_shingle_ids].view(np.int64)
        freqs = doc_freqs[row_shingle_ids]
        median_freq = freqs[len(freqs) // 2]
        mid_freq_shingles = shingles[
            (2 * freqs > median_freq) & (freqs < 2 * median_freq)
        ]
        fingerprints[row] = xxhash.xxh3_128_digest(shingles.tobytes())
        families[row], typicalities[row] = int(mid_freq_shingles.min()), len(
            mid_freq_shingles
        ) ** 2 / len(shingles)
        tokens[row] = shingles[freqs > 1]
    return pa.table(
        {
            "node": block.first_row + np.arange(n_rows),
            "doc_id": block.rows.field("doc_id"),
            "key": block.rows.field("key").cast(
                pa.struct({"id": pa.int64(), "digest": pa.int64()})
            ),
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "typicality": pa.array(typicalities, pa.float64()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one representative ``node`` per distinct candidate set, without the ``tokens`` column."""
    by_fingerprint = shingle_sets.dropna(subset="fingerprint").groupBy(
        "fingerprint", "size", "family", "typicality"
    )
    return materialize(
        by_fingerprint.agg(F.min("node").alias("node"), F.min("doc_id").alias("set_id"))
    )


def _with_group_keys(
    shingle_sets: DataFrame, distinct_sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return the distinct sets with their tokens and an assigned ``group_key``.

    A family that is too large for one group is hash-partitioned across several, and the member with the
    highest ``typicality`` becomes its ``pivot``.
    """
    load = F.greatest(
        F.col("size") / settings.group_tokens, F.lit(1 / _MAX_GROUP_MEMBERS)
    )
    families = distinct_sets.groupBy("family").agg(
        F.ceil(F.sum(load)).alias("n_groups"),
        F.max_by("node", "typicality").alias("typical"),
    )
    assignments = distinct_sets.join(materialize(families), "family").select(
        "node",
        F.struct(
            "family", F.pmod(F.xxhash64("fingerprint"), "n_groups").alias("part")
        ).alias("group_key"),
        F.when(F.col("n_groups") > 1, F.col("typical")).alias("pivot"),
    )
    return materialize(
        shingle_sets.select("node", "size", "tokens").join(assignments, "node")
    )


def _with_hubs(grouped_sets: DataFrame, percent: int) -> DataFrame:
    """Set ``hub`` to the family's pivot for each set that matches that pivot.

    Sets that share a hub need no pairwise comparison, so a large near-duplicate family takes linear time.
    """
    pivots = grouped_sets.filter("node = pivot").selectExpr(
        "pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    n_common = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    matches_pivot = (100 + percent) * n_common >= percent * (
        F.col("size") + F.col("pivot_size")
    )
    large_family_sets = grouped_sets.join(pivots, "pivot").withColumn(
        "hub", F.when(matches_pivot, F.col("pivot"))
    )
    return large_family_sets.unionByName(
        grouped_sets.filter("pivot IS NULL"), allowMissingColumns=True
    )
