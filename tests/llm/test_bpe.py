"""Test BPE encoding against the tokenizers library and check that round trips are lossless."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm import bpe, queries
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    write,
)

FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd ' 'S 'r a the aaa 1 000 ! ... é 語 😀 ² <|endoftext|> <|endoftext <".split(),
    *[" ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u200b", "\0"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def codec():
    return queries.load_byte_pair_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_reference(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def test_encode_matches_reference_across_unicode_range(codec, library):
    code_points = (
        code for code in range(0, sys.maxunicode, 53) if not 0xD800 <= code < 0xE000
    )
    texts = [f"{chr(code)}'s {chr(code)}1" for code in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_encode_with_random_vocabularies_where_greedy_matching_fails(seed):
    rng = random.Random(seed)
    vocab = {bytes([byte]): byte for byte in range(256)}
    merges = []
    while len(merges) < 12:
        left, right = rng.choices([b"a", b"b", *map(b"".join, merges)], k=2)
        if vocab.setdefault(left + right, len(vocab)) == 256 + len(merges):
            merges.append((left, right))

    def encode_with_sequential_merges(text: str) -> bytes:
        delimited = "".join(f"[{char}]" for char in text).encode()
        for left, right in merges:
            delimited = delimited.replace(
                b"[%s][%s]" % (left, right), b"[%s]" % (left + right)
            )
        return np.array(
            [vocab[token] for token in delimited[1:-1].split(b"][")], "<u4"
        ).tobytes()

    lengths = [*(rng.randint(1, 14) for _ in range(300)), *range(15, 150)]
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in rng.sample(lengths, len(lengths))
    ]
    encoded = bpe.BytePairCodec(vocab, merges, {}).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(encode_with_sequential_merges, texts))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    decoded = codec.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_token_digests_match_reference(spark, library, tmp_path):
    rng = random.Random(0)
    long_words = ["x" * 30_000, generate_text(rng, 9000).replace(" ", "")]
    rows = with_edge_case_rows(
        make_document_rows([generate_text(rng, 50_000, "de"), *long_words])
    )
    expected = Counter(
        (
            row["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for row in rows
        for text in [row["text"] or ""]
        for ids in [encode_with_reference(library, text)]
    )
    assert (
        collect_row_counts(
            queries.compute_token_digests(spark, write(tmp_path, "documents", rows))
        )
        == expected
    )


def test_encode_decode_round_trip_preserves_text(spark, codec):
    rows = with_edge_case_rows(
        make_document_rows(["It's <|endoftext|> here", "b", "c"])
    )
    decoded_df = bpe.decode(bpe.encode(create_documents_df(spark, rows), codec), codec)
    assert collect_row_counts(decoded_df, "doc_id", "decoded") == Counter(
        (row["doc_id"], row["text"] or "") for row in rows
    )
    assert not bpe.round_trip(create_documents_df(spark, []), codec).collect()
