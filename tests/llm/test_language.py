"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import language, queries
from ebbwatch.llm.trie import PieceTrie
from tests.llm.corpus import (
    SYLLABLES,
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
)

PIECES = {b"a": 0.3, b"b": 0.2, b"ab": 0.15, b"ba": 0.1, b"aba": 0.2, b"bbbb": 0.05}


def enumerate_segmentations(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    prefixes = (piece for piece in PIECES if word.startswith(piece))
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abababa", b"bbbbba", b"ba"]
    lattice = language.SegmentationLattice(
        PieceTrie({piece: n for n, piece in enumerate(PIECES)}), pa.array(words)
    )
    log_probs = np.log(list(PIECES.values()))[lattice.pieces]
    likelihoods, expected_counts = [], Counter()
    for word in words:
        path_probs = {
            tuple(path): math.prod(map(PIECES.get, path))
            for path in enumerate_segmentations(word)
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            for piece in path:
                expected_counts[piece] += probability / likelihoods[-1]
    assert np.exp(lattice.log_likelihoods(log_probs)) == pytest.approx(likelihoods)
    actual_counts = np.bincount(lattice.pieces, lattice.edge_posteriors(log_probs))
    assert actual_counts == pytest.approx([expected_counts[piece] for piece in PIECES])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        row
        for lang in SYLLABLES
        for row in make_document_rows([generate_text(rng, 1200, lang)], lang=lang)
    ]
    return language.fit(
        create_documents_df(spark, with_edge_case_rows(rows)),
        queries.load_language_pieces(),
    )


def test_predictions_depend_only_on_text(spark, model):
    rng = random.Random(2)
    labelled_texts = [
        (lang, generate_text(rng, n, lang))
        for lang in SYLLABLES
        for n in (6, 40, 20_000)
    ]
    labelled_texts += [
        ("de", generate_text(rng, 20, "de").upper()),
        ("es", generate_text(rng, 3000, "es").replace(" ", "")),
    ]
    labelled_texts += [("und", text) for text in (None, "", " \n", "12 34 !! €")]
    predictions = language.identify_languages(
        create_documents_df(
            spark, make_document_rows((text for _, text in labelled_texts), lang="en")
        ),
        model,
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == [
        lang for lang, _ in labelled_texts
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_confidence_filter_drops_rejected_rows_and_preserves_others(spark, model):
    rejected_texts = ["123", None, "日本語のテキスト", "русский текст"]
    docs = create_documents_df(
        spark,
        [
            *make_document_rows(["schung einkeit", *rejected_texts]),
            *make_document_rows(["schung einkeit"]),
        ],
    )
    assert collect_row_counts(
        language.filter_by_language_confidence(docs, model)
    ) == collect_row_counts(docs.filter("doc_id = 0"))


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = create_documents_df(
        spark, [{"lang": lang, "text": "a"} for lang in ("nl", "af")]
    )
    predictions = language.identify_languages(
        docs, language.fit(docs, [], iterations=1)
    ).collect()
    assert predictions == [(None, "af", pytest.approx(0.5))] * 2


def test_empty_training_set_predicts_undetermined_language(spark):
    model = language.fit(create_documents_df(spark, []), [b"ab"])
    assert collect_row_counts(
        language.identify_languages(
            create_documents_df(spark, make_document_rows(["words"])), model
        )
    ) == {(0, "und", 0.0): 1}
    assert not language.identify_languages(
        create_documents_df(spark, []), model
    ).collect()


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.predict_languages(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[
            0
        ]
        > 0.95
    )
