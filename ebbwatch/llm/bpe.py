"""Byte-level BPE using speculative tokenization and verification.

Greedy longest match generates candidate tokens for each word. A token sequence is the BPE encoding
of its bytes if and only if every adjacent pair is, so all pairs are validated at once, and only words
with an invalid pair fall back to merging in rank order. Each distinct word in a batch is encoded
once, and no shuffle is required.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per document,
the layout that training data loaders memory-map.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import lengths_to_bounds, owners, pack_binary, unpack_binary
from ebbwatch.llm.pretokenizer import WordSplitter
from ebbwatch.llm.tables import pushdown_barrier
from ebbwatch.llm.texts import map_slices, iter_slices
from ebbwatch.llm.trie import PieceTrie

TOKEN_TYPE = np.dtype("<u4")

_NO_MERGE_RANK = np.iinfo(np.int32).max
_WORD_BATCH_BYTES = 2**18

# Words that fail validation are merged in a vectorized batch up to this length, and individually
# above it. Both paths give the same result.
_SHORT_WORD_BYTES = 64


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }


class MergeTable:
    """BPE merge rules in rank order, each given as (left, right, result) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int) -> None:
        lefts, rights, results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(results))
        self._n_tokens = n_tokens
        self._pairs = pd.Index(lefts * n_tokens + rights)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._results = results
        self._made_at, self._left, self._right = np.full((3, n_tokens), -1)
        self._made_at[results], self._left[results], self._right[results] = (
            ranks,
            lefts,
            rights,
        )
        max_input_ranks = np.maximum(self._made_at[lefts], self._made_at[rights])
        if (self._made_at[results] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, of tokens that are made earlier"
            )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below ``rank_limit`` would cross.

        The merges that produced the two tokens are undone in reverse order. At each step, the subtokens
        on either side of the boundary must not have a merge that precedes the one just undone. Rank ties
        go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            unresolved = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pending = pending[unresolved]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[unresolved]
            left = np.where(undo_left, self._right[left], left)[unresolved]
            right = np.where(undo_left, right, self._left[right])[unresolved]
        return is_compatible

    def reachable(self, byte_tokens: Sequence[int]) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. BPE never outputs any others."""
        results = self._results
        lefts = self._left[results]
        rights = self._right[results]
        is_compatible = self.compatible(lefts, rights, self._made_at[results])
        tokens = set(byte_tokens)
        for result, left, right in np.stack([results, lefts, rights], axis=1)[
            is_compatible
        ].tolist():
            if left in tokens and right in tokens:
                tokens.add(result)
        return tokens

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply exact BPE merges to one word in O(n log n), lowest rank first and leftmost on ties."""
        get_rank = self._rank_of_pair.get
        n_tokens = self._n_tokens
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = (get_rank(left * n_tokens + right) for left, right in pairwise(symbols))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if (
                right == end
                or get_rank(symbols[pos] * n_tokens + symbols[right]) != rank
            ):
                continue
            merged = symbols[pos] = self._results.item(rank)
            symbols[right] = -1
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (
                left >= 0
                and (rank := get_rank(symbols[left] * n_tokens + merged)) is not None
            ):
                heapq.heappush(heap, (rank, left))
            if (
                right < end
                and (rank := get_rank(merged * n_tokens + symbols[right])) is not None
            ):
                heapq.heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol >= 0]

    def apply_together(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized ``apply`` for short words delimited by ``bounds``. Each pass applies one merge per word."""
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while True:
            ranks[bounds[1:] - 1] = _NO_MERGE_RANK
            positions = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            ) & (2**32 - 1)
            has_merge = ranks[positions] < _NO_MERGE_RANK
            if not has_merge.any():
                return symbols, bounds
            positions = positions[has_merge]
            merged = self._results[ranks[positions]]
            symbols = np.delete(symbols, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            positions = positions - np.arange(len(positions))
            bounds = bounds - lengths_to_bounds(has_merge)
            symbols[positions] = merged
            pair_starts = np.append(positions - 1, positions)
            ranks[pair_starts] = self._ranks(
                symbols[pair_starts], symbols.take(pair_starts + 1, mode="wrap")
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_tokens + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a byte-level BPE vocabulary."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ) -> None:
        pieces = {
            token: piece for piece, token in chain(ids.items(), special_tokens.items())
        }
        self.n_tokens = max(pieces) + 1
        self._pieces = pa.array(
            [pieces.get(token, b"") for token in range(self.n_tokens + 1)], pa.binary()
        )
        self._byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)])
        self._merges = MergeTable(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], self.n_tokens
        )
        reachable = self._merges.reachable(self._byte_tokens.tolist())
        self._trie = PieceTrie(
            {pieces[token]: token for token in reachable} | dict(special_tokens)
        )
        self._splitter = WordSplitter(list(special_tokens))

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE from a JSON file in the ``tokenizers`` library format."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if model["type"] != "BPE" or spec["normalizer"] or not is_plain_byte_level:
            raise ValueError(
                f"{path} is no byte-level BPE without normalisation and prefix space"
            )
        alphabet = _byte_alphabet()

        def to_bytes(piece: str) -> bytes:
            return bytes(map(alphabet.__getitem__, piece))

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {to_bytes(piece): token for piece, token in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {added["content"].encode(): added["id"] for added in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Special token strings map to their special token ids."""
        data, bounds = unpack_binary(texts, np.uint8)
        word_bounds = self._splitter.split(data, bounds)
        words = pack_binary(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary
        encoded = [
            self._encode_words(distinct_words[rows])
            for rows in iter_slices(distinct_words, _WORD_BATCH_BYTES)
        ]
        tokens_by_word = pa.chunked_array(encoded, pa.binary()).take(words.indices)
        tokens, token_bounds = unpack_binary(tokens_by_word, TOKEN_TYPE)
        return pack_binary(tokens, token_bounds[np.searchsorted(word_bounds, bounds)])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Unknown ids are skipped; invalid UTF-8 is replaced with U+FFFD."""
        tokens, bounds = unpack_binary(token_ids, TOKEN_TYPE)
        data, piece_bounds = unpack_binary(
            self._pieces.take(np.minimum(tokens, self.n_tokens)), np.uint8
        )
        raw_texts = pack_binary(data, piece_bounds[bounds]).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_bounds = unpack_binary(words, np.uint8)
        tokens, bounds = self._propose(data, byte_bounds)
        word_indices = owners(bounds)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid_pair = self._merges.compatible(
            tokens[pair_starts], tokens[pair_starts + 1]
        )
        failed_indices = np.unique(word_indices[pair_starts[~is_valid_pair]])

        is_short = np.diff(byte_bounds)[failed_indices] <= _SHORT_WORD_BYTES
        short_indices = failed_indices[is_short]
        long_indices = failed_indices[~is_short]
        reencoded = [
            self._merge_short(words.take(short_indices)),
            self._merge_long(words.take(long_indices)),
        ]
        take_indices = np.arange(len(words))
        take_indices[np.append(short_indices, long_indices)] = len(words) + np.arange(
            len(failed_indices)
        )
        return pa.concat_arrays(
            [pack_binary(tokens.astype(TOKEN_TYPE), bounds), *reencoded]
        ).take(take_indices)

    def _merge_short(self, words: pa.Array) -> pa.Array:
        data, bounds = unpack_binary(words, np.uint8)
        tokens, bounds = self._merges.apply_together(self._byte_tokens[data], bounds)
        return pack_binary(tokens.astype(TOKEN_TYPE), bounds)

    def _merge_long(self, words: pa.Array) -> pa.Array:
        data, bounds = unpack_binary(words, np.uint8)
        merged = [
            self._merges.apply(self._byte_tokens[data[a:b]].tolist())
            for a, b in pairwise(bounds)
        ]
        lengths = np.fromiter(map(len, merged), np.int64)
        return pack_binary(
            np.fromiter(chain.from_iterable(merged), TOKEN_TYPE),
            lengths_to_bounds(lengths),
        )

    def _propose(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate tokens from greedy longest match, and the word offsets into that token array."""
        longest_matches, match_ends = np.zeros((2, len(data)), np.int64)
        for length, starts, pieces in self._trie.matches(data, bounds):
            longest_matches[starts], match_ends[starts] = pieces, starts + length
        is_token_start = np.zeros(len(data), bool)
        positions, ends = bounds[:-1], bounds[1:]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions]
            positions, ends = positions[positions < ends], ends[positions < ends]
        starts = np.flatnonzero(is_token_start)
        return longest_matches[starts], np.searchsorted(starts, bounds)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing any existing columns with those names.

    Null text is encoded as an empty string. Texts are never truncated or padded. Rows are encoded
    independently, so duplicate rows get the same ids and empty input produces empty output.
    """
    token_ids = map_slices(codec.encode, F.make_valid_utf8("text"), "binary")
    return _with_token_count(docs.withColumn("token_ids", pushdown_barrier(token_ids)))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing one. Null decodes to empty text."""
    return df.withColumn(
        "decoded",
        pushdown_barrier(map_slices(codec.decode, F.col("token_ids"), "string")),
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``token_ids``, ``decoded`` and ``n_tokens``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["token_ids", "decoded"]
        )

    result_col = map_slices(
        encode_and_decode, F.make_valid_utf8("text"), "token_ids binary, decoded string"
    )
    result_df = docs.select("doc_id", pushdown_barrier(result_col).alias("both"))
    return _with_token_count(result_df.select("doc_id", "both.*"))


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", F.expr(f"octet_length(token_ids) div {TOKEN_TYPE.itemsize}")
    )
