"""Exact substring deduplication of a corpus using sparse suffix arrays.

A *window* is any substring of the given length within a document. Its *anchor* is its minimizer, the
k-mer with the smallest hash, so identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor, and together they form a *segment*. Only one suffix per segment needs
sorting, rather than one per byte, and only if the anchor occurs more than once.

Segments are bucketed by anchor. Within each bucket, both the suffixes starting at the anchor and the
reversed prefixes ending there are sorted. A window that starts ``d`` bytes before the anchor is a
duplicate if and only if another segment matches ``d`` bytes backwards and the remaining bytes forwards.

Identical segments are deduplicated before sorting. A bucket that is still oversized is split by
dividing its segments into shorter runs of windows, which overlap more and so get longer anchors.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm import stretches
from ebbwatch.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    materialize,
    materialize_with_cleanup,
)

# Buckets with more distinct segments than this are split. Also roughly how many a task sorts at a time.
BUCKET_SIZE = 4096

_SPLIT_FACTOR = 8
_SEGMENT_POSITIONS_SCHEMA = f"owner {DOCUMENT_KEY_TYPE}, anchor long, start long, lead long, size long, periodic long"
_SEGMENTS_SCHEMA = f"owner {DOCUMENT_KEY_TYPE}, start long, lead long, content binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeats(
    docs: DataFrame, length: int = 400, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add a ``spans`` column of duplicated byte ranges, replacing any existing column of that name.

    Spans are the maximal ranges ``[start, end)`` of the UTF-8 text covered by substrings of ``length``
    bytes that also occur at another position, in the same or another row. Every occurrence is marked, so
    duplicate rows match each other. Null texts and texts shorter than ``length`` have no spans; long texts
    are not truncated. Ids may be duplicated or null. Empty input gives empty output.
    """
    if length < 1 or bucket_size < 1:
        raise ValueError("length and bucket_size must be positive")

    def build_spans() -> DataFrame:
        texts = docs.select(document_key().alias("owner"), F.col("text").cast("binary"))
        anchors = materialize(
            texts.mapInArrow(
                partial(stretches.locate, length=length), _SEGMENT_POSITIONS_SCHEMA
            )
        )
        max_windows = length - stretches.choose_anchor_length(length) + 1
        ranges = _find_repeated_ranges(
            _find_candidate_segments(texts, anchors), length, max_windows, bucket_size
        )
        periodic_ranges = anchors.filter("periodic > 0").selectExpr(
            "owner", "start", "start + periodic"
        )
        return _merge_ranges(ranges.union(periodic_ranges))

    # Avoid a broadcast join: the spans table grows with the corpus, and its file size understates its real size.
    spans = materialize_with_cleanup(docs.sparkSession, build_spans).hint(
        "shuffle_hash"
    )
    keyed_df = docs.drop("spans").select(
        document_key().alias("owner"), F.struct("*").alias("document")
    )
    return keyed_df.join(spans, "owner", "left").select(
        "document.*", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Run ``find_repeats`` and add the remaining bytes as ``kept``. Removal may split a multi-byte character."""
    remove_spans_udf = F.arrow_udf(stretches.without_spans, "binary")
    annotated_df = find_repeats(docs, length, bucket_size)
    return annotated_df.withColumn(
        "kept", remove_spans_udf(F.col("text").cast("binary"), F.col("spans"))
    )


def _find_candidate_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return segments with a duplicate anchor: ``owner``, ``start``, ``lead`` (anchor offset) and ``content``."""
    duplicate_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    by_owner = anchors.join(duplicate_anchors, "anchor", "semi").groupBy("owner")
    # Duplicate rows share an owner key. Each row emits all of that owner's segments, so they count as duplicates.
    positions = materialize(
        by_owner.agg(F.collect_set(F.struct("start", "lead", "size")).alias("places"))
    )
    return texts.join(positions.hint("shuffle_hash"), "owner").mapInArrow(
        stretches.cut_out, _SEGMENTS_SCHEMA
    )


def _find_repeated_ranges(
    candidates: DataFrame, length: int, max_windows: int, bucket_size: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` of the range covered by duplicate windows in each segment.

    A segment has at most ``max_windows`` windows. All contain its anchor, so they cover one contiguous range.
    """
    digest = F.unhex(
        F.sha2(F.concat(F.format_string("%d:", "lead").cast("binary"), "content"), 256)
    )
    candidates = materialize(candidates.withColumn("digest", digest))
    bucket = F.xxhash64(
        F.substring("content", F.col("lead") + 1, length - max_windows + 1)
    )
    distinct_df = materialize(
        candidates.groupBy("digest", "lead", "content")
        .count()
        .withColumn("bucket", bucket)
    )
    ranges = distinct_df.filter("count > 1").selectExpr(
        "digest", "0 AS low", "octet_length(content) AS high"
    )

    n_shards = distinct_df.count() // bucket_size + 1
    oversized_buckets = materialize(
        distinct_df.groupBy("bucket").count().filter(F.col("count") > bucket_size)
    )
    if max_windows > 1 and not oversized_buckets.isEmpty():
        max_subsegment_windows = math.ceil(max_windows / _SPLIT_FACTOR)
        subsegments = _split_segments(
            distinct_df.join(oversized_buckets, "bucket", "semi"),
            length,
            max_subsegment_windows,
        )
        ranges = ranges.union(
            _find_repeated_ranges(
                subsegments, length, max_subsegment_windows, bucket_size
            )
        )
        distinct_df = distinct_df.join(oversized_buckets, "bucket", "anti")
    shards = distinct_df.withColumn("shard", F.pmod("bucket", F.lit(n_shards))).groupBy(
        "shard"
    )
    schema = "digest binary, low long, high long"
    ranges = ranges.union(
        shards.applyInArrow(
            lambda shard: stretches.find_shard_repeats(shard, length), schema
        )
    )

    merged_ranges = ranges.groupBy("digest").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    matched_df = candidates.join(materialize(merged_ranges), "digest")
    return matched_df.selectExpr("owner", "start + low AS start", "start + high AS end")


def _split_segments(segments: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split segments into subsegments of at most ``max_windows`` windows, by distance from the anchor."""
    lead = F.col("lead")
    shift = F.col("piece") * max_windows
    min_lead = length - F.octet_length("content") + lead
    max_distance = F.least(lead, shift + max_windows - 1)
    min_distance = F.greatest(min_lead, shift)
    subsegment_ids = F.sequence(
        F.floor(min_lead / max_windows), F.floor(lead / max_windows)
    )
    return segments.withColumn("piece", F.explode(subsegment_ids)).select(
        F.col("digest").alias("owner"),
        (lead - max_distance).alias("start"),
        (max_distance - shift).alias("lead"),
        F.substring(
            "content", lead - max_distance + 1, max_distance - min_distance + length
        ).alias("content"),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges for each owner.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    collected_df = ranges.groupBy("owner").agg(
        F.collect_set(F.struct("start", "end")).alias("all")
    )
    bounds_df = collected_df.select(
        "owner", *(F.sort_array(f"all.{name}").alias(name) for name in ("start", "end"))
    )
    span_starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    return bounds_df.select(
        "owner", F.arrays_zip(span_starts, span_ends).cast(_SPANS_TYPE).alias("spans")
    )
