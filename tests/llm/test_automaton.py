"""Compare the automaton's scores with a token-by-token reference implementation of the smoothing formula."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import automaton, queries
from tests.llm.corpus import (
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    words,
)


def held_out(row: dict) -> bool:
    return row["doc_id"] is not None and row["doc_id"] % 3 == 1


class ReferenceNgramModel:
    """In-memory n-gram model. A context's count is the sum over its continuations; None is the end token."""

    def __init__(
        self, texts: list[str | None], smoothing: automaton.SmoothingSettings
    ) -> None:
        self.smoothing = smoothing
        longest_ngrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        )
        self.followers = Counter()
        for ngram, count in self.counts.items():
            self.followers[ngram[:-1]] += count
        self.mass = self.followers[()] + 0.5 * (
            sum(len(ngram) == 1 for ngram in self.counts) + 1
        )

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ("start of text", *words(text), None)
        return [
            tokens[max(0, end - self.smoothing.order) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / self.mass
        lower_order_prob = self.probability(ngram[1:])
        mix = self.smoothing.mix
        prior = self.smoothing.prior
        smoothed_prob = (self.counts[ngram] + prior * lower_order_prob) / (
            self.followers[ngram[:-1]] + prior
        )
        return (1 - mix) * smoothed_prob + mix * lower_order_prob


@pytest.mark.parametrize(
    "smoothing",
    [
        automaton.SmoothingSettings(),
        automaton.SmoothingSettings(order=4, mix=0, prior=2),
    ],
)
def test_scores_match_reference_model(spark, smoothing):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices("a b c d E".split(), k=rng.randrange(9)))
        for _ in range(80)
    ]
    rows = with_edge_case_rows(
        make_document_rows(
            [*texts, *(generate_text(rng, n) for n in (100, 200, 300, 20_000))]
        )
    )
    model = ReferenceNgramModel(
        [row["text"] for row in rows if not held_out(row)], smoothing
    )
    expected = [
        (
            (
                row["doc_id"],
                held_out(row),
                len(ngrams),
                sum(ngram[-1:] in model.counts for ngram in ngrams),
            ),
            model.followers[()],
            sum(math.log10(model.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(model.probability(ngram)) for ngram in ngrams),
        )
        for row in rows
        for ngrams in [model.grams(row["text"])]
    ]
    result_df = automaton.score(
        create_documents_df(spark, rows),
        F.col("doc_id") % 3 == 1,
        smoothing,
        block_bytes=200,
    )
    actual = [(row[:4], *row[4:]) for row in result_df.collect()]
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-10
        )


def test_ngram_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    scores_df = queries.score_with_corpus_model(spark, sample_dir).filter("held_out")
    ngram_score, unigram_score = scores_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert ngram_score > unigram_score


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = automaton.score(
        create_documents_df(spark, make_document_rows(["a b"])), F.lit(True)
    ).collect()
    assert row[2:] == (3, 0, 0, 0.0, 0.0)
    assert not automaton.score(create_documents_df(spark, []), F.lit(False)).count()
