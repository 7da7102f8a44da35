"""Blocks of tokenised documents, with sharded aggregation of corpus-wide counts.

Each block sends its distinct keys and local counts to the shards that own them. Each shard sums the
counts and returns the totals in request order, so keys are shuffled only once. Even a hot key costs only
one entry per block, and the full count table is never collected on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ebbwatch.llm.arrays import (
    compress_columns,
    decompress_columns,
    pack_binary,
    find_run_bounds,
    unpack_binary,
)
from ebbwatch.llm.tables import get_shuffle_partitions, materialize
from ebbwatch.llm.texts import (
    SLICE_BYTES,
    SLICE_ROWS,
    rebatch_by_size,
    tokenize,
    hash_words,
)

BLOCK_BYTES = SLICE_BYTES
SHARD_KEYS = 2**20

# Rows are numbered within their block, and blocks within the task that created them.
_BLOCKS_PER_TASK = 2**20

# Use one task per shard or block, capped at this many tasks per shuffle partition.
_TASKS_PER_PARTITION = 8

# Counts are encoded as single bytes. This sentinel means the count is the next entry in the overflow array.
_COUNT_OVERFLOW_MARKER = 255

_BLOCK_SCHEMA = "block long, n_tokens long, hashes binary, ids binary, bounds binary"
_COUNT_REQUEST_SCHEMA = "block long, shard int, keys binary, small binary, large binary"
_COUNT_RESPONSE_SCHEMA = "block long, shard int, small binary, large binary, shard_keys long, shard_total long"


@dataclass(frozen=True)
class Block:
    """Tokenised documents, stored as ``ids`` that index into word ``hashes`` and are delimited by ``bounds``.

    Each document ends with an end token. Document ``i`` has the globally unique row ID ``first_row + i``,
    and ``rows[i]`` holds all its columns except the text.
    """

    first_row: int
    rows: pa.StructArray
    hashes: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Block:
        """Deserialize a block from a single Arrow row."""
        hashes, _ = unpack_binary(row["hashes"], np.uint64)
        (ids,), (bounds,) = (
            decompress_columns(row[name][0].as_py()) for name in ("ids", "bounds")
        )
        return cls(row["block"][0].as_py(), row["rows"][0].values, hashes, ids, bounds)


class BlockedCorpus:
    """Documents split into blocks and materialized, so that every pass and task retry sees the same blocks."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "rows", ArrayType(docs.drop("text").schema)
        )
        self._blocks = materialize(
            docs.mapInArrow(
                lambda batches: _split_into_blocks(batches, block_bytes), schema
            )
        )
        task_id = F.expr(f"block div {SLICE_ROWS * _BLOCKS_PER_TASK}")
        block_index = F.expr(f"block div {SLICE_ROWS}")
        stats_df = self._blocks.agg(
            F.sum("n_tokens"),
            F.max(task_id) + 1,
            F.max(block_index % _BLOCKS_PER_TASK) + 1,
        )
        n_tokens, n_tasks, slots_per_task = (value or 1 for value in stats_df.first())
        self._slot = (task_id * slots_per_task + block_index % _BLOCKS_PER_TASK).cast(
            "int"
        )
        self._n_slots = n_tasks * slots_per_task
        spark = docs.sparkSession
        self._n_shards = max(
            math.ceil(n_tokens / SHARD_KEYS), spark.sparkContext.defaultParallelism
        )

    def count(
        self, count_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum counts across blocks. ``count_keys`` must return sorted distinct 64-bit hashes and their counts."""
        n_shards = self._n_shards

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    block = Block.from_row(batch[i : i + 1])
                    yield _build_count_requests(
                        block.first_row, *count_keys(block), n_shards
                    )

        by_shard = _group_round_robin(
            self._blocks.mapInArrow(emit_requests, _COUNT_REQUEST_SCHEMA),
            "shard",
            n_shards,
        )
        return materialize(
            by_shard.applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA)
        )

    @staticmethod
    def totals(counts_df: DataFrame) -> tuple[int, int]:
        """Return the number of keys with a positive count and the sum of all counts in a ``count`` result."""
        shard_stats = counts_df.select("shard", "shard_keys", "shard_total").distinct()
        n_keys, total = shard_stats.agg(
            F.sum("shard_keys"), F.sum("shard_total")
        ).first()
        return n_keys or 0, total or 0

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *count_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing the global counts of its keys from each ``count`` result."""
        n_parts = len(count_dfs)

        def process_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            parts = (
                responses.filter(pc.field("part") == part).sort_by("shard")
                for part in range(n_parts)
            )
            return func(Block.from_row(block_row), *map(_unpack_counts, parts))

        tagged_dfs = (
            df.withColumn("part", F.lit(part)) for part, df in enumerate(count_dfs)
        )
        grouped_blocks, grouped_responses = (
            _group_round_robin(df.withColumn("slot", self._slot), "slot", self._n_slots)
            for df in (self._blocks, reduce(DataFrame.unionByName, tagged_dfs))
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, schema
        )


def _group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based ID, assigning groups to partitions round-robin. Hash partitioning would cause skew."""
    n_tasks = min(
        n_groups, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(n_tasks, group_col).groupBy(group_col)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_row = TaskContext.get().partitionId() * _BLOCKS_PER_TASK * SLICE_ROWS
    for batch in rebatch_by_size(batches, block_bytes):
        words, ids, bounds = tokenize(batch["text"])
        rows = batch.drop_columns("text").to_struct_array()
        yield pa.record_batch(
            {
                "block": [first_row],
                "n_tokens": [len(ids)],
                "hashes": pack_binary(hash_words(words)),
                "ids": [compress_columns(ids)],
                "bounds": [compress_columns(bounds)],
                "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            }
        )
        first_row += SLICE_ROWS


def _build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition the sorted keys into equal hash ranges and build one request per non-empty shard.

    The cost scales with the block's key count, not with the number of shards, which grows with the corpus.
    """
    shard_ids = np.minimum(
        keys // np.uint64((2**64 - 1) // n_shards), n_shards - 1
    ).astype(np.int32)
    bounds = find_run_bounds(shard_ids)
    messages = {
        "block": np.full(len(bounds) - 1, block_id),
        "shard": shard_ids[bounds[:-1]],
        "keys": pack_binary(keys, bounds),
        **_pack_counts(counts, bounds),
    }
    return pa.record_batch(messages)


def _aggregate_shard_counts(messages: pa.Table) -> pa.Table:
    keys, bounds = unpack_binary(messages["keys"], np.uint64)
    key_indices, unique_keys = pd.factorize(keys)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, key_indices, _unpack_counts(messages))
    return pa.table(
        {
            "block": messages["block"],
            "shard": messages["shard"],
            **_pack_counts(totals[key_indices], bounds),
            "shard_keys": np.full(len(messages), np.count_nonzero(totals)),
            "shard_total": np.full(len(messages), totals.sum()),
        }
    )


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "small": pack_binary(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large": pack_binary(
            counts[overflow_indices].astype(np.int64),
            np.searchsorted(overflow_indices, bounds),
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = unpack_binary(messages["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = unpack_binary(
        messages["large"], np.int64
    )[0]
    return counts
