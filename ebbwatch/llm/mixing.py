"""Interleave sources according to target weights with a Pfair schedule (Baruah et al., 1996).

Each source is shuffled and split into blocks, and the mix is a sequence of slots that hold one block
each. Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
after any number of slots every source is less than one block away from its target share.

With integer weights the schedule is periodic, with a period equal to their sum. Only one period is
computed sequentially, by a single task that streams it into a table. Blocks are then joined to that
table to look up their slots.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.sql import quoted
from ebbwatch.llm.tables import get_shuffle_partitions, materialize
from ebbwatch.operators.ordered import with_positions
from ebbwatch.runtime import create_small_dataframe

# Fractional weights are quantised to this resolution. Integer weights are exact at any magnitude.
WEIGHT_RESOLUTION = 2**16

PLACEMENT_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)

# Broadcast source and slot tables up to this size. Above it, Spark picks the join strategy; results are the same.
MAX_BROADCAST_ROWS = 2**16

_SLICES_PER_TASK = 4
_SLOTS_PER_BATCH = 2**14


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a weighted mix of sources.

    ``weights`` are relative. The key ``None`` covers all null or unlisted sources, which are treated as
    a single source. A block has ``block_size`` documents. The mix has ``n_blocks`` slots; by default it
    ends when the first source is exhausted. In a longer mix, that source's slots stay empty.
    """

    weights: Mapping[str | None, float]
    block_size: int = 8
    n_blocks: int | None = None

    def __post_init__(self) -> None:
        if self.block_size < 1 or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "the block size must be positive, and weights finite and not negative"
            )

    def whole_weights(self) -> dict[str | None, int]:
        """Return the positive weights as integers in lowest terms, rounding only if any are fractional."""
        weights = {
            source: weight for source, weight in self.weights.items() if weight > 0
        }
        total = sum(weights.values())
        if any(weight % 1 for weight in weights.values()):
            weights = {
                source: max(1, round(WEIGHT_RESOLUTION * w / total))
                for source, w in weights.items()
            }
        divisor = math.gcd(*map(int, weights.values()))
        return {source: int(weight) // divisor for source, weight in weights.items()}


@dataclass(frozen=True)
class QuotaRecipe:
    """A recipe with a block quota per source, which scales to any number of sources.

    ``blocks`` has one row per ``source``, including null, with a positive ``quota`` that is also its weight.
    """

    blocks: DataFrame
    block_size: int


class Turn(NamedTuple):
    """Schedule entry for the ``turn``-th block, within a period, of the source with index ``lane``."""

    lane: int
    turn: int
    release: int
    deadline: int
    slot: int


class _MixLayout(NamedTuple):
    """Rows with ``lane``, ``weight`` and ``rank``, the schedule table, and the period and mix length in slots."""

    ranked: DataFrame
    turns: DataFrame
    period: int
    n_blocks: int


def pfair_period(
    weights: Sequence[int], n_sources: Sequence[int] | None = None
) -> Iterator[Turn]:
    """Yield one period of the schedule in slot order, breaking deadline ties by source order.

    ``n_sources`` is the number of consecutive sources with each weight, one by default. They share release
    times and deadlines, so memory scales with the number of weights rather than the number of sources.
    """
    n_sources = n_sources or [1] * len(weights)
    lane_offsets = [0, *accumulate(n_sources)]
    period = sum(weight * n for weight, n in zip(weights, n_sources))
    pending_queue = [(0, group, 0) for group in range(len(weights))]
    ready_queue: list[tuple[int, int, int, int, int]] = []
    for slot in range(period):
        while pending_queue and pending_queue[0][0] <= slot:
            release, group, turn = heapq.heappop(pending_queue)
            deadline = -(-(turn + 1) * period // weights[group])
            heapq.heappush(
                ready_queue, (deadline, lane_offsets[group], group, turn, release)
            )
        deadline, lane, group, turn, release = heapq.heappop(ready_queue)
        if lane + 1 < lane_offsets[group + 1]:
            heapq.heappush(ready_queue, (deadline, lane + 1, group, turn, release))
        else:
            heapq.heappush(
                pending_queue, ((turn + 1) * period // weights[group], group, turn + 1)
            )
        yield Turn(lane, turn, release, deadline, slot)


def build_capped_recipe(
    docs: DataFrame, cap: float = 2.0, block_size: int = 8
) -> QuotaRecipe:
    """Build quotas from each source's row count, capped at ``cap`` times the mean count across sources.

    Null counts as a source. Quotas are rounded up to whole blocks.
    """
    if block_size < 1 or not cap > 0:
        raise ValueError("the block size and the cap must be positive")
    counts_df = materialize(docs.groupBy("source").count())
    total, n_sources = counts_df.agg(F.sum("count"), F.count("*")).first()
    capped_count = F.least("count", F.lit(cap * total / n_sources if n_sources else 0))
    return QuotaRecipe(
        counts_df.select("source", F.ceil(capped_count / block_size).alias("quota")),
        block_size,
    )


def schedule_mix(
    docs: DataFrame, recipe: MixRecipe | QuotaRecipe, seed: int = 0
) -> DataFrame:
    """Add ``PLACEMENT_COLUMNS`` to every row, replacing any existing columns with those names.

    ``block`` is the index within the source, ``slot`` is the index within the mix, and ``position`` orders
    all documents. ``in_mix`` is false for surplus rows scheduled after the end of the mix. A source with no
    weight is excluded from the mix, and its other placement columns are null.

    Rows within a source are ordered by a hash of ``seed``, ``doc_id`` and ``text``; both columns may be
    null. Duplicate rows are ranked consecutively. Empty and very long texts count as one document each,
    and empty input gives an empty schedule.
    """
    docs = docs.drop(*PLACEMENT_COLUMNS)
    return _compute_placements(docs, recipe, seed).select(
        *_restore_input_columns(docs), *PLACEMENT_COLUMNS
    )


def mix(docs: DataFrame, recipe: MixRecipe | QuotaRecipe, seed: int = 0) -> DataFrame:
    """Return the rows that ``schedule_mix`` includes in the mix, unchanged and in schedule order."""
    return (
        _compute_placements(docs, recipe, seed)
        .filter("in_mix")
        .orderBy("position")
        .select(*_restore_input_columns(docs))
    )


def _restore_input_columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"own_{i}").alias(name) for i, name in enumerate(docs.columns)]


def _compute_placements(
    docs: DataFrame, recipe: MixRecipe | QuotaRecipe, seed: int
) -> DataFrame:
    """Compute each row's placement. Input columns are aliased by index to avoid collisions and allow pruning."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    aliased_columns = (
        F.col(quoted(name)).alias(f"own_{i}") for i, name in enumerate(docs.columns)
    )
    keyed_df = docs.select(*aliased_columns, "source", sort_key.alias("draw"))
    build_layout = (
        _build_quota_layout if isinstance(recipe, QuotaRecipe) else _build_recipe_layout
    )
    ranked_df, schedule_df, period, n_blocks = build_layout(keyed_df, recipe)

    period_start = F.expr("block div nullif(weight, 0)") * period
    return (
        ranked_df.withColumn(
            "block",
            F.when(F.col("weight") > 0, F.expr(f"rank div {recipe.block_size}")),
        )
        .withColumn("turn", F.try_mod("block", "weight"))
        .join(schedule_df, ["lane", "turn"], "left")
        .withColumns(
            {
                name: period_start + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )
        .withColumn("target_share", F.try_divide(F.nullifzero("weight"), F.lit(period)))
        .withColumn(
            "position",
            F.col("slot") * recipe.block_size + F.col("rank") % recipe.block_size,
        )
        .withColumn("in_mix", F.coalesce(F.col("slot") < n_blocks, F.lit(False)))
    )


def _build_quota_layout(rows: DataFrame, quotas: QuotaRecipe) -> _MixLayout:
    """Build a layout ordered by quota and source name. The mix spans whole periods, so quotas are met exactly."""
    # Safe to collect: k distinct quotas require at least k * (k + 1) / 2 blocks, so there are few of them.
    quota_counts = dict(sorted(quotas.blocks.groupBy("quota").count().collect()))
    n_blocks = sum(quota * n for quota, n in quota_counts.items())
    n_periods = math.gcd(*quota_counts) or 1
    period = n_blocks // n_periods
    weights = [quota // n_periods for quota in quota_counts]
    lanes_df = materialize(
        with_positions(quotas.blocks, [], ["quota", "source"]).selectExpr(
            "source AS lane_source",
            "position AS lane",
            f"quota div {n_periods} AS weight",
        )
    )
    lanes_df = _broadcast_if_small(lanes_df, sum(quota_counts.values()))
    rows = rows.join(lanes_df, F.col("source").eqNullSafe(F.col("lane_source")), "left")
    ranked_df, _ = _rank_within_sources(rows.fillna({"lane": -1, "weight": 0}))
    schedule_df = _build_schedule_table(
        rows.sparkSession, period, weights, list(quota_counts.values())
    )
    return _MixLayout(ranked_df, schedule_df, period, n_blocks)


def _build_recipe_layout(rows: DataFrame, recipe: MixRecipe) -> _MixLayout:
    """Build a layout with sources in the order the recipe lists them."""
    spark = rows.sparkSession
    weights = recipe.whole_weights()
    period = sum(weights.values())
    lane_weights = list(weights.values())
    lane_by_source = {source: lane for lane, source in enumerate(weights)}
    lanes_df = create_small_dataframe(
        spark,
        (
            {"source": source, "lane": lane, "weight": weights[source]}
            for source, lane in lane_by_source.items()
        ),
        "source string, lane long, weight long",
    )
    defaults = {"lane": lane_by_source.get(None, -1), "weight": weights.get(None, 0)}
    ranked_df, counts_df = _rank_within_sources(
        rows.join(F.broadcast(lanes_df), "source", "left").fillna(defaults)
    )
    row_counts = dict(counts_df.collect())
    block_counts = [
        math.ceil(row_counts.get(lane, 0) / recipe.block_size)
        for lane in lane_by_source.values()
    ]
    # Large weights produce a long period, so only schedule it until every source has had an empty slot.
    required_slots = max(
        (
            (n + 1) * period // weight + 1
            for weight, n in zip(lane_weights, block_counts)
        ),
        default=0,
    )
    schedule_df = _build_schedule_table(
        spark, min(period, required_slots), lane_weights
    )
    n_blocks = (
        _find_first_empty_slot(schedule_df, lane_weights, block_counts)
        if recipe.n_blocks is None
        else recipe.n_blocks
    )
    return _MixLayout(ranked_df, schedule_df, period, n_blocks)


def _build_schedule_table(
    spark: SparkSession,
    n_slots: int,
    weights: Sequence[int],
    n_sources: Sequence[int] | None = None,
) -> DataFrame:
    """Materialize the first ``n_slots`` entries of ``pfair_period``, streaming them in batches."""

    def generate_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = islice(pfair_period(weights, n_sources), n_slots)
        while batch := list(islice(turns, _SLOTS_PER_BATCH)):
            yield pa.record_batch(dict(zip(Turn._fields, map(pa.array, zip(*batch)))))

    schema = ", ".join(f"{name} long" for name in Turn._fields)
    return _broadcast_if_small(
        materialize(
            spark.range(1, numPartitions=1).mapInArrow(generate_batches, schema)
        ),
        n_slots,
    )


def _broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def _rank_within_sources(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based ``rank`` within each lane, and the row count per lane.

    Each lane is spread across all tasks by ranges of the ``draw`` hash, so a dominant source does not
    cause skew, and the ranks do not depend on the number of tasks.
    """
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    slice_counts_df = materialize(rows.groupBy("lane", "slice").count())
    slice_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("slice")
    ) - F.col("count")
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("lane", "slice").orderBy("draw")) - 1
    )
    joined_df = rows.join(
        slice_counts_df.withColumn("earlier", slice_offset), ["lane", "slice"]
    )
    lane_counts_df = slice_counts_df.groupBy("lane").agg(F.sum("count"))
    return (
        joined_df.withColumn("rank", F.col("earlier") + rank_in_slice),
        lane_counts_df,
    )


def _find_first_empty_slot(
    schedule_df: DataFrame, weights: Sequence[int], block_counts: Sequence[int]
) -> int:
    """Return the first slot assigned to a source that has no blocks left."""
    period = sum(weights)
    empty_turns = (
        {"lane": lane, "turn": n % weight, "start": n // weight * period}
        for lane, (weight, n) in enumerate(zip(weights, block_counts))
    )
    empty_turns_df = create_small_dataframe(
        schedule_df.sparkSession, empty_turns, "lane long, turn long, start long"
    )
    return (
        empty_turns_df.join(schedule_df, ["lane", "turn"])
        .agg(F.min(F.col("start") + F.col("slot")))
        .first()[0]
        or 0
    )
