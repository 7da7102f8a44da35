"""Test substring deduplication against brute-force window counts, and suffix sorting against sorted()."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import queries, repeats, suffix_sort
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    write,
)


def brute_force_repeats(rows: list[dict], length: int) -> list[tuple]:
    """Return the document ID, repeated spans and remaining bytes for each row."""
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                row["doc_id"],
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def found(spark, rows: list[dict], length: int, **options) -> Counter:
    result = repeats.remove_repeats(
        create_documents_df(spark, rows), length, **options
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


def test_digests_match_brute_force_at_minimum_repeat_length(spark, tmp_path):
    rng = random.Random(1)
    at_threshold = generate_text(rng, 200)[:400]
    below_threshold = generate_text(rng, 200)[:399]
    passage = generate_text(rng, 150, "de")
    texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
        "z" * 401,
        "y" * 400,
        "ab" * 40_000,
    ]
    texts += [
        f"{generate_text(rng, 90)} {passage[rng.randrange(200):]} {generate_text(rng, 50)}"
        for _ in range(20)
    ]
    texts += [
        f"{(repeated_text := generate_text(rng, 120, 'es'))} {generate_text(rng, 30_000)} {repeated_text}"
    ]
    rows = with_edge_case_rows(
        make_document_rows(
            [
                generate_text(rng, 150),
                generate_text(rng, 150),
                generate_text(rng, 150),
                *texts,
            ]
        )
    )
    sizes = [len((row["text"] or "").encode()) for row in rows]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for size, (doc_id, spans, remaining_bytes) in zip(
            sizes, brute_force_repeats(rows, 400)
        )
    )
    assert (
        collect_row_counts(
            queries.summarize_repeated_passages(
                spark, write(tmp_path, "documents", rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize(("length", "bucket_size"), [(1, 100), (14, 100_000), (14, 30)])
def test_random_repeats_match_brute_force_with_and_without_bucket_splitting(
    spark, length, bucket_size
):
    rng = random.Random(length)
    rows = with_edge_case_rows(
        make_document_rows(
            "".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)
        )
    )
    assert found(spark, rows, length, bucket_size=bucket_size) == Counter(
        brute_force_repeats(rows, length)
    )


def test_handles_empty_input(spark):
    assert not found(spark, [], 400)


def to_symbol_array(strings: list[bytes]) -> np.ndarray:
    width = max(map(len, strings)) + 1
    return np.array(
        [
            [byte + 1 for byte in string] + [0] * (width - len(string))
            for string in strings
        ],
        np.int16,
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=9).map(str.encode), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_suffixes_are_sorted_within_buckets(buckets):
    strings = [string for bucket in buckets for string in bucket]
    order, lcp_array = suffix_sort.sort_suffixes(
        to_symbol_array(strings), np.cumsum([0, *map(len, buckets)])
    )
    sorted_buckets = [sorted(bucket) for bucket in buckets]
    assert [strings[i] for i in order] == [
        string for bucket in sorted_buckets for string in bucket
    ]
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(bucket[i - 1 : i + 1])) if i else -1
        for bucket in sorted_buckets
        for i in range(len(bucket))
    ]


def test_sort_retries_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        suffix_sort, "_verified", verify_spy := mock.Mock(wraps=suffix_sort._verified)
    )
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"abcdefgh", k=6)) for _ in range(16)]
    order, _ = suffix_sort.sort_suffixes(
        to_symbol_array(strings), np.array([0, 16]), prime=53
    )
    assert [strings[i] for i in order] == sorted(strings) and verify_spy.call_count > 1
