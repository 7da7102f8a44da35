"""Test Kneser-Ney perplexities against a reference implementation, and per-language thresholds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import kneser_ney, queries
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    words,
)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], size: int | None) -> None:
        word_counts = Counter(word for text in texts for word in words(text))
        ranked_words = sorted(
            (word for word in word_counts if word_counts[word] > 1),
            key=lambda word: (-word_counts[word], word),
        )
        self.vocabulary = set(ranked_words[:size])
        self.n_unknown = max(len(word_counts) - len(self.vocabulary), 1)
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            self.discounts[order] = [0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[order] = (
                    estimates if min(estimates) > 0 else self.discounts[order]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.probability = cache(self.probability)

    def trigrams(self, text: str | None) -> list[tuple]:
        mapped_words = (
            word if word in self.vocabulary else "< unk" for word in words(text)
        )
        tokens = ["< s", "< s", *mapped_words, "< end"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.vocabulary) + 2)
        )
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(count, 3) - 1]
            for word, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = self.trigrams(text)
        probabilities = (
            self.probability(ngram) / (self.n_unknown if ngram[-1] == "< unk" else 1)
            for ngram in ngrams
        )
        return 10 ** (-sum(map(math.log10, probabilities)) / len(ngrams))


def generate_zipf_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n_words))


@pytest.mark.parametrize(("size", "shard_entries"), [(None, 10**6), (40, 500)])
def test_perplexities_match_reference_model(spark, size, shard_entries):
    rng = random.Random(4)
    training_rows = make_document_rows(
        [None, *(generate_zipf_text(rng, rng.randrange(80)) for _ in range(150))]
    )
    rows = with_edge_case_rows(
        make_document_rows(
            [
                *(generate_zipf_text(rng, n) for n in [*range(40), 20_000]),
                training_rows[5]["text"],
            ]
        )
    )
    reference_model = ReferenceKneserNeyModel(
        [row["text"] for row in training_rows], size
    )
    symbols = [*reference_model.vocabulary, "< unk", "< end"]
    assert sum(
        reference_model.probability(("w1", "w2", symbol)) for symbol in symbols
    ) == pytest.approx(1)

    model = kneser_ney.fit(
        create_documents_df(spark, training_rows), size, shard_entries
    )
    result_df = kneser_ney.compute_perplexities(
        create_documents_df(spark, rows), model, task_text_bytes=4000
    )
    expected = {
        (r["doc_id"], len(words(r["text"])) + 1): reference_model.perplexity(r["text"])
        for r in rows
    }
    actual = result_df.collect()
    assert len(actual) == len(rows)
    assert {
        (row.doc_id, row.n_tokens): row.perplexity for row in actual
    } == pytest.approx(expected, rel=1e-4)


def test_large_vocabulary_preserves_counts_for_all_repeated_words(spark):
    texts = [
        " ".join(f"w{n:05}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    training_texts = [*texts, *texts, "seen only once"]
    model = kneser_ney.fit(
        create_documents_df(spark, make_document_rows(training_texts)),
        shard_entries=10**5,
    )
    assert len(model.router.words) == 70_000

    eval_texts = [
        texts[0][:34],
        texts[-1][-34:],
        "w65531 w65532 w65533",
        "w04461 w69998 w69999",
        "never seen",
    ]
    reference_model = ReferenceKneserNeyModel(training_texts, None)
    actual = (
        kneser_ney.compute_perplexities(
            create_documents_df(spark, make_document_rows(eval_texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [*map(reference_model.perplexity, eval_texts)], rel=1e-4
    )


def test_threshold_is_computed_per_language(spark):
    rng = random.Random(6)
    model = kneser_ney.fit(
        create_documents_df(
            spark, make_document_rows(generate_text(rng, 200) for _ in range(40))
        )
    )
    rows = [
        {
            "doc_id": n,
            "lang": lang,
            "text": f"{generate_text(rng, 30)} {generate_text(rng, n_german_words, 'de')}",
        }
        for lang, n_german_words in (("en", 0), ("de", 30), (None, 10))
        for n in range(10)
    ]
    classified_rows = kneser_ney.classify_by_perplexity(
        create_documents_df(spark, [*rows, {"lang": "en"}, {"lang": "xx"}]), model, 70
    ).collect()
    assert Counter(row.lang for row in classified_rows if row.kept) == {
        "en": 7,
        "de": 7,
        None: 7,
    }
    assert all(
        row.kept == (row.n_tokens > 1 and row.perplexity <= row.threshold)
        for row in classified_rows
    )


def test_empty_training_set_keeps_all_documents(spark):
    model = kneser_ney.fit(create_documents_df(spark, []))
    classified_df = kneser_ney.classify_by_perplexity(
        create_documents_df(spark, make_document_rows(["a", "b c"])), model, 50
    )
    assert all(row.kept for row in classified_df.collect())
    assert not kneser_ney.classify_by_perplexity(
        create_documents_df(spark, []), model
    ).count()


def test_small_training_sample_rejects_mostly_low_quality_documents(spark, sample_dir):
    classified_df = queries.classify_document_perplexity(spark, sample_dir, sample=100)
    labelled_df = classified_df.join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_quality = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_quality[1] > 0.97 and retention_by_quality[0] < 0.4
