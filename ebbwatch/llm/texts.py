"""Utilities for splitting Arrow text batches into size-bounded slices and tokenizing them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import lengths_to_bounds, find_run_bounds

# Target amount of text a task processes at a time. Documents are never split, so a long one can exceed it.
SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2**15


class Tokens(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Each text ends with an empty-string sentinel token."""

    words: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` bytes and at most ``SLICE_ROWS`` rows each."""
    lengths = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes // SLICE_ROWS + 1
    )
    for start, stop in pairwise(
        find_run_bounds(lengths_to_bounds(lengths)[:-1] // target_bytes).tolist()
    ):
        yield slice(start, stop)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: Column, result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column slice by slice. It must return one value per row."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    return F.arrow_udf(apply_to_slices, result_type)(texts)


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase A-Z and split on ASCII whitespace. A null text produces only the end-of-text sentinel.

    ``words`` holds the distinct words, and ``ids`` indexes into it.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )
    encoded = word_lists.flatten().dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words))
