"""Byte-level kernels for exact substring deduplication. See ``repeats`` for terminology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ebbwatch.llm.arrays import find_run_bounds, unpack_binary
from ebbwatch.llm.suffix_sort import sort_suffixes
from ebbwatch.llm.texts import rebatch_by_size

_TILE_WINDOWS = 2**16
_POSITION_BITS = 32
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def choose_anchor_length(length: int) -> int:
    """Return a power-of-two anchor length, long enough to be rare but short enough for many windows to share."""
    return 1 << (length // 8).bit_length()


def locate(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Yield the anchor hash and position of every segment in batches of ``owner`` and ``text``.

    Periodic text repeats the same segment once per period. Only the first occurrence is emitted, with
    ``periodic`` set to the number of bytes that the whole run covers.
    """
    for batch in rebatch_by_size(batches):
        data, bounds = unpack_binary(batch["text"], np.uint8)
        segments = []
        for row in np.flatnonzero(np.diff(bounds) >= length).tolist():
            text = data[bounds[row] : bounds[row + 1]]
            for tile_start in range(0, len(text) - length + 1, _TILE_WINDOWS):
                tile = text[tile_start : tile_start + _TILE_WINDOWS + length - 1]
                anchors, starts, *extents = _collapse_periodic_runs(
                    tile, _find_minimizers(tile, length)
                )
                segments.append(
                    (np.full(len(starts), row), anchors, tile_start + starts, *extents)
                )
        if segments:
            rows, *columns = map(np.concatenate, zip(*segments))
            names = ["owner", "anchor", "start", "lead", "size", "periodic"]
            yield pa.record_batch([batch["owner"].take(rows), *columns], names)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each segment's bytes from batches of ``owner``, ``text`` and ``places`` (start, lead, size)."""
    for batch in rebatch_by_size(batches):
        texts = batch["text"].to_pylist()
        rows = np.repeat(
            np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
        )
        starts, leads, sizes = batch["places"].flatten().flatten()
        positions = zip(rows.tolist(), starts.to_pylist(), sizes.to_pylist())
        contents = pa.array(
            [texts[row][start : start + size] for row, start, size in positions],
            pa.binary(),
        )
        names = ["owner", "start", "lead", "content"]
        yield pa.record_batch(
            [batch["owner"].take(rows), starts, leads, contents], names
        )


def find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Build forward and backward suffix arrays per bucket and return each segment's duplicated byte range."""
    shard = shard.sort_by("bucket")
    bucket_bounds = find_run_bounds(shard["bucket"].to_numpy())
    leads = shard["lead"].to_numpy()
    data, bounds = unpack_binary(shard["content"], np.uint8)
    anchor_offsets = bounds[:-1] + leads
    forward = sort_suffixes(
        _symbols(data, anchor_offsets, bounds[1:] - anchor_offsets, 1), bucket_bounds
    )
    backward = sort_suffixes(
        _symbols(data, anchor_offsets - 1, leads, -1), bucket_bounds
    )

    low, high = np.zeros((2, len(shard)), np.int64)
    for distance in range(backward.common.max() + 1):
        window_keys = backward.classes(distance) * len(shard) + forward.classes(
            length - distance
        )
        duplicate_rows = np.flatnonzero(pd.Index(window_keys).duplicated(keep=False))
        low[duplicate_rows] = leads[duplicate_rows] - distance
        high[duplicate_rows] = np.maximum(
            high[duplicate_rows], low[duplicate_rows] + length
        )
    return pa.table({"digest": shard["digest"], "low": low, "high": high}).filter(
        high > 0
    )


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's bytes with its spans removed. Spans must be in ascending order."""
    results = []
    for text, text_spans in zip(texts, spans):
        data = text.as_py() or b""
        bounds = [
            0,
            *(span[field] for span in text_spans.as_py() for field in ("start", "end")),
            len(data),
        ]
        results.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.array(results, pa.binary())


def _find_minimizers(text: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor hash, start, lead and size of each segment of ``text``.

    Both the rolling hash and the sliding-window minimum are computed by doubling.
    """
    hashes = text.astype(np.uint64)
    for level in range(choose_anchor_length(length).bit_length() - 1):
        half = 1 << level
        hashes = (
            hashes[:-half] * np.uint64(pow(_ODD_MULTIPLIER, half, 2**64))
            + hashes[half:]
        )
    hashes *= np.uint64(_ODD_MULTIPLIER)

    # Pack the position into the low bits so that ties go to the leftmost hash.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    target_width = length - choose_anchor_length(length) + 1
    while step := min(width, target_width - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    run_bounds = find_run_bounds(minimizers)
    starts = run_bounds[:-1]
    offsets = (minimizers[starts] % 2**_POSITION_BITS).view(np.int64)
    return np.stack(
        [
            hashes[offsets].view(np.int64),
            starts,
            offsets - starts,
            run_bounds[1:] - starts + length - 1,
        ]
    )


def _collapse_periodic_runs(text: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Keep the first of each run of identical segments, and append an array row with each run's byte length."""
    anchors, starts, leads, sizes = segments
    periodic_sizes = np.zeros_like(starts)
    keep_mask = np.ones(len(starts), bool)
    run_bounds = find_run_bounds(anchors ^ leads << _POSITION_BITS ^ sizes)
    for run in np.flatnonzero(np.diff(run_bounds) > 1).tolist():
        first = run_bounds[run]
        last = run_bounds[run + 1] - 1
        run_bytes = text[starts[first] : starts[last] + sizes[last]]
        period = starts[first + 1] - starts[first]
        if np.array_equal(run_bytes[:-period], run_bytes[period:]):
            periodic_sizes[first], keep_mask[first + 1 : last + 1] = (
                len(run_bytes),
                False,
            )
    return np.vstack([segments, periodic_sizes])[:, keep_mask]


def _symbols(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Return a zero-padded matrix of the bytes read from each offset in ``direction``, each incremented by 1."""
    steps = np.arange(lengths.max() + 1)
    symbols = (
        data.take(offsets[:, None] + direction * steps, mode="clip").astype(np.int16)
        + 1
    )
    return symbols * (steps < lengths[:, None])
