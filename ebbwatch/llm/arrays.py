"""NumPy helpers for ragged arrays, stored as flat values plus the offsets (bounds) of each run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to bounds, such that run ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_within_runs(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each value within its run."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    bounds = find_run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def extend_hash(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Compute a sequence's 64-bit hash from the hashes of its prefix and its last item."""
    mixed = (prefix_hash ^ (prefix_hash >> 30)) * _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed + item_hash


def pack_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack each run into one binary value, or all values into one if ``bounds`` is omitted.

    Spark transfers binary values without deserializing their contents.
    """
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row bounds. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, split into byte planes so that small values compress well."""
    planes = np.stack(columns, axis=1).astype("<i8").view(np.uint8).T
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return np.array(planes.shape, "<i4").tobytes() + b"".join(frames)


def decompress_columns(payload: bytes) -> np.ndarray:
    """Decompress the output of ``compress_columns`` into an int64 matrix with one row per input column."""
    n_planes, length = np.frombuffer(payload, "<i4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(payload[8:], n_planes * length, "zstd"), np.uint8
    )
    return np.ascontiguousarray(planes.reshape(n_planes, length).T).view("<i8").T
