"""Test that filtering an operator's output does not duplicate computation in the query plan."""

from __future__ import annotations

import pytest

from ebbwatch.llm import bpe, language, pii, quality_rules, queries
from tests.llm.corpus import make_document_rows, write


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = make_document_rows(["a few words", "and some more"], lang="en")
    return queries.read(
        spark, write(tmp_path_factory.mktemp("plans"), "documents", rows), "documents"
    )


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def make_byte_codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec({bytes([byte]): byte for byte in range(256)}, [], {})


def test_filtering_quality_results_does_not_repeat_tokenization(docs):
    evaluated_df = quality_rules.evaluate_quality(docs, docs)
    for condition in ("kept", "NOT base_failed", "n_repeat_words > 0"):
        assert get_optimized_plan(evaluated_df.filter(condition)).count(
            "split("
        ) <= get_optimized_plan(evaluated_df).count("split(")


@pytest.mark.parametrize(
    ("operator", "condition"),
    [
        (lambda docs: bpe.encode(docs, make_byte_codec()), "n_tokens > 11"),
        (lambda docs: bpe.round_trip(docs, make_byte_codec()), "decoded != ''"),
        (
            lambda docs: language.identify_languages(
                docs, language.fit(docs, [], iterations=1)
            ),
            "lang_pred = 'en'",
        ),
        (pii.find_spans, "size(spans) = 0"),
        (pii.redact, "text != ''"),
    ],
)
def test_python_udf_runs_once_with_predicate_pushdown(docs, operator, condition):
    filtered_df = operator(docs).filter(f"{condition} AND doc_id = 1")
    _, plan_below_udf = get_optimized_plan(filtered_df).split("ArrowEvalPython")
    assert "Filter" in plan_below_udf
    assert [row.doc_id for row in filtered_df.collect()] == [1]
