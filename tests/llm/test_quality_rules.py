"""Test text statistics and likelihood ratios against a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from ebbwatch.llm import quality_rules, queries
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    words,
)


def compute_reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_hash_buckets(text: str | None, n_buckets: int) -> list[int]:
    tokens = [word.encode() for word in words(text, lower=False)]
    unigram_hashes = [xxhash.xxh64_intdigest(word, 42) for word in tokens]
    bigram_hashes = [
        xxhash.xxh64_intdigest(token, previous_hash)
        for previous_hash, token in zip(unigram_hashes, tokens[1:])
    ]
    return [value % n_buckets for value in unigram_hashes + bigram_hashes]


def test_statistics_scores_and_filter_decisions_match_reference(spark):
    rng = random.Random(3)
    unique_words = [f"u{n}" for n in range(60)]
    texts = [generate_text(rng, n) for n in (49, 50, 51, 300, 100_000)]
    texts += [" ".join(unique_words[:30] + ["again"] * n) for n in (30, 31)]
    texts += [
        "".join(rng.choices(["a", "B", " ", " ", "\n", "\r", "#", "<é>"], k=60))
        for _ in range(60)
    ]
    texts += [generate_text(rng, 9000).replace(" ", "### ")]
    rows = with_edge_case_rows(make_document_rows(texts))
    trusted_rows = make_document_rows(generate_text(rng, 2000) for _ in range(20))
    rules = quality_rules.QualityRules(buckets=2**14)
    evaluated_df = quality_rules.evaluate_quality(
        create_documents_df(spark, rows),
        create_documents_df(spark, trusted_rows),
        rules,
    )
    assert "Python" not in evaluated_df._jdf.queryExecution().executedPlan().toString()
    evaluated_rows = evaluated_df.collect()
    expected_metrics = Counter(
        (row["doc_id"], *compute_reference_quality_metrics(row["text"])) for row in rows
    )
    assert Counter(row[:7] for row in evaluated_rows) == expected_metrics

    raw_counts, target_counts = (
        Counter(b for row in dataset for b in compute_hash_buckets(row["text"], 2**14))
        for dataset in (rows, trusted_rows)
    )
    scale = target_counts.total() / raw_counts.total()
    bucket_weights = {
        b: math.log(
            (target_counts[b] + rules.smoothing)
            / (raw_counts[b] * scale + rules.smoothing)
        )
        for b in raw_counts
    }
    expected_log_ratios = {
        (row["doc_id"], len(words(row["text"]))): (
            sum(map(bucket_weights.get, doc_buckets)) / len(doc_buckets)
            if doc_buckets
            else None
        )
        for row in rows
        for doc_buckets in [compute_hash_buckets(row["text"], 2**14)]
    }
    assert {
        (row.doc_id, row.n_words): row.log_ratio for row in evaluated_rows
    } == pytest.approx(expected_log_ratios, abs=1e-6)
    assert all(
        row.kept == (not row.base_failed and row.log_ratio >= rules.min_score)
        for row in evaluated_rows
    )


def test_empty_trusted_set_applies_only_heuristic_rules(spark):
    docs = create_documents_df(
        spark, make_document_rows([generate_text(random.Random(1), 60), "short"])
    )
    empty_df = create_documents_df(spark, [])
    assert collect_row_counts(
        quality_rules.evaluate_quality(docs, empty_df), "kept", "log_ratio"
    ) == {(True, 0.0): 1, (False, 0.0): 1}
    assert not quality_rules.evaluate_quality(empty_df, docs).collect()


@pytest.mark.parametrize(("balance_by", "german_kept"), [("lang", True), (None, False)])
def test_balancing_keeps_language_underrepresented_in_trusted_set(
    spark, balance_by, german_kept
):
    rng = random.Random(4)

    def generate_rows(n: int, lang: str) -> list[dict]:
        return make_document_rows(
            (generate_text(rng, 400, lang) for _ in range(n)), lang=lang
        )

    low_quality_rows = [
        {"text": generate_text(rng, 400).replace(" ", " ### "), "lang": "en"}
        for _ in range(3)
    ]
    row_groups = [generate_rows(300, "en"), generate_rows(300, "de"), low_quality_rows]
    docs = create_documents_df(
        spark,
        [
            row | {"doc_id": group_id}
            for group_id, rows in enumerate(row_groups)
            for row in rows
        ],
    )
    trusted_df = create_documents_df(
        spark, generate_rows(80, "en") + generate_rows(4, "de")
    )
    evaluated_df = quality_rules.evaluate_quality(
        docs, trusted_df, quality_rules.QualityRules(balance_by=balance_by)
    )
    assert collect_row_counts(evaluated_df, "doc_id", "kept") == {
        (0, True): 300,
        (1, german_kept): 300,
        (2, False): 3,
    }


def test_separates_low_and_high_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, table) for table in ("documents", "labels")
    )
    evaluated_df = quality_rules.evaluate_quality(
        docs, queries.select_trusted_documents(docs, labels.filter("doc_id % 4 > 0"))
    )
    held_out_df = evaluated_df.join(labels.filter("doc_id % 4 = 0"), "doc_id").filter(
        "n_words >= 50"
    )
    retention_by_quality = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_quality[1] > 0.97 and retention_by_quality[0] < 0.1
