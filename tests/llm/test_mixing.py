"""Test Pfair schedule fairness and the source composition of the data mix."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm import mixing
from tests.llm.corpus import collect_row_counts, create_documents_df


def make_corpus(**sizes: int) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {"doc_id": n, "text": f"text {n}", "source": source}
        for n, source in enumerate(sources)
    ]


def compute_max_lag(schedule: list, weights: dict) -> Fraction:
    allocated_slots = Counter()
    lags = []
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(schedule, 1):
        allocated_slots[source] += 1
        lags += [
            abs(Fraction(n_slots * w, total_weight) - allocated_slots[s])
            for s, w in weights.items()
        ]
    return max(lags)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
def test_source_lag_stays_below_one_block(weights):
    assignments = list(mixing.pfair_period(weights))
    assert all(
        assignment.release <= assignment.slot < assignment.deadline
        for assignment in assignments
    )
    assert (
        compute_max_lag(
            [assignment.lane for assignment in assignments], dict(enumerate(weights))
        )
        < 1
    )


@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 5)), min_size=1, max_size=7)
)
def test_grouping_equal_weight_sources_does_not_change_schedule(groups):
    expanded_weights = [
        weight for weight, n_sources in groups for _ in range(n_sources)
    ]
    assert list(mixing.pfair_period(*zip(*groups))) == list(
        mixing.pfair_period(expanded_weights)
    )


def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, "code": 2}
    docs = create_documents_df(spark, make_corpus(web=900, books=200, code=60, spam=10))
    scheduled_rows = mixing.schedule_mix(
        docs, mixing.MixRecipe(weights, block_size=4)
    ).collect()
    mixed_rows = sorted(
        (row for row in scheduled_rows if row.in_mix), key=lambda row: row.position
    )
    assert len(scheduled_rows) == 1170 and [row.position for row in mixed_rows] == list(
        range(len(mixed_rows))
    )
    assert compute_max_lag([row.source for row in mixed_rows[::4]], weights) < 1
    assert Counter(row.source for row in mixed_rows)["code"] == 60
    assert {
        (row.slot, row.in_mix) for row in scheduled_rows if row.source == "spam"
    } == {(None, False)}

    mixed_df = mixing.mix(docs.repartition(5), mixing.MixRecipe(weights, block_size=4))
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in mixed_rows
    ]


def test_caps_only_dominant_source_and_includes_small_sources_in_mean(spark):
    edge_case_rows = [{"source": None}] * 3 + [
        {"doc_id": 1, "text": "x" * 10**6, "source": ""}
    ]
    docs = create_documents_df(
        spark, make_corpus(web=800, a=100, b=60, c=30, d=6) + edge_case_rows
    )
    recipe = mixing.build_capped_recipe(docs, block_size=2)
    # The cap is twice the mean source size: 2 * 1,000 documents / 7 sources = 285.7, or 143 blocks.
    assert dict(recipe.blocks.collect()) == {
        "web": 143,
        "a": 50,
        "b": 30,
        "c": 15,
        "d": 3,
        None: 2,
        "": 1,
    }
    mixed_df = mixing.schedule_mix(docs, recipe).where("in_mix")
    partial_block_rows = mixed_df.where(
        "source = '' OR (source IS NULL AND block = 1)"
    ).collect()
    unused_positions = {2 * row.slot + 1 for row in partial_block_rows}
    assert collect_row_counts(mixed_df, "position") == Counter(
        (position,) for position in set(range(488)) - unused_positions
    )
    assert collect_row_counts(docs, "source") - collect_row_counts(
        mixed_df, "source"
    ) == {("web",): 514}


def test_many_equal_sized_sources_keep_all_rows(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id % 2000) AS source"
    )
    assert mixing.mix(docs, mixing.build_capped_recipe(docs)).count() == 200_000


def test_long_tail_sources_get_individual_caps_and_shares(spark):
    sizes = {f"site{n}": 20 if n < 1100 else 1 + n % 3 for n in range(4000)}
    quotas = {source: min(size, 14) for source, size in sizes.items()}
    docs = create_documents_df(spark, make_corpus(**sizes))
    n_slots = sum(quotas.values())
    mixed_rows = (
        mixing.schedule_mix(docs, mixing.build_capped_recipe(docs, block_size=1))
        .where("in_mix")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows) == quotas
    assert sorted(row.slot for row in mixed_rows) == list(range(n_slots))
    for row in mixed_rows:
        share = Fraction(quotas[row.source], n_slots)
        assert row.block < (row.slot + 1) * share and row.slot * share < row.block + 1


def test_quotas_stay_exact_when_block_count_exceeds_weight_resolution(spark):
    source_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id < 18 THEN 'small' ELSE string(id % 3) END AS source"
    n_docs = 3 * mixing.WEIGHT_RESOLUTION + 13_417
    docs = spark.range(n_docs).selectExpr("id AS doc_id", "'text' AS text", source_expr)
    schedule_pdf = (
        mixing.schedule_mix(docs, mixing.build_capped_recipe(docs, block_size=1))
        .toArrow()
        .to_pandas()
    )
    assert int(schedule_pdf.in_mix.sum()) == n_docs
    assert sorted(schedule_pdf.slot) == list(range(n_docs))
    source_size = schedule_pdf.groupby("source").doc_id.transform("size")
    assert (schedule_pdf.release == schedule_pdf.block * n_docs // source_size).all()
    assert (
        schedule_pdf.deadline == -(-(schedule_pdf.block + 1) * n_docs // source_size)
    ).all()
    assert (
        (schedule_pdf.release <= schedule_pdf.slot)
        & (schedule_pdf.slot < schedule_pdf.deadline)
    ).all()


def test_large_integer_weights_are_not_rounded(spark):
    recipe = mixing.MixRecipe({"web": 2 * 10**12 + 1, "code": 10**12}, block_size=1)
    assert recipe.whole_weights() == recipe.weights
    scheduled_rows = (
        mixing.schedule_mix(
            create_documents_df(spark, make_corpus(web=50, code=10)), recipe
        )
        .orderBy("slot")
        .collect()
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    mixed_sources = [row.source for row in scheduled_rows if row.in_mix]
    assert (
        mixed_sources.count("code") == 10
        and compute_max_lag(mixed_sources, recipe.weights) < 1
    )


def test_rounds_fractional_weights_and_rejects_negative_weights():
    assert mixing.MixRecipe({"a": 0.75, "b": 0.25, "c": 0}).whole_weights() == {
        "a": 3,
        "b": 1,
    }
    with pytest.raises(ValueError):
        mixing.MixRecipe({"a": -1})


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert not mixing.mix(docs, mixing.build_capped_recipe(docs)).collect()
