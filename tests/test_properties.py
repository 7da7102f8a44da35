"""Property-based tests that check invariants on small tables generated by Hypothesis."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.operators import cleaning, drift, evaluation
from ebbwatch.runtime import run_concurrently, create_small_dataframe
from tests.support import collect_by_key, create_log_df, pairwise_auc, rows

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)

raw_rows = st.fixed_dictionaries(
    {
        "user_id": st.sampled_from(["7", "07", " 7", "7\x1c", "", "\t", None]),
        "ts": st.sampled_from([0, None]),
        "level": st.sampled_from(["free", None]),
        "length": st.sampled_from([1.5, math.nan, None]),
    }
)
samples = st.lists(
    st.sampled_from([0.0, -0.0, 1.0, math.inf]) | st.floats(allow_nan=False), min_size=5
)


@few_examples
@given(st.lists(raw_rows, min_size=20))
def test_every_raw_row_is_missing_key_duplicate_or_retained(spark, raw):
    first_line_by_key = {}
    for line_no, row in enumerate(raw, start=1):
        if user_id := (row["user_id"] or "").strip():
            first_line_by_key.setdefault(
                (user_id, row["ts"], row["length"] == 1.5), line_no
            )
    n_missing_key = sum(not (row["user_id"] or "").strip() for row in raw)

    logs = {"log": create_log_df(spark, raw)}
    audit = collect_by_key(cleaning.build_cleaning_audit(logs), "source")["all"]
    assert (audit.keyless_rows, audit.surplus_rows) == (
        n_missing_key,
        len(raw) - n_missing_key - len(first_line_by_key),
    )
    assert rows(cleaning.clean_events(logs), "line_no") == [
        (line_no,) for line_no in first_line_by_key.values()
    ]


@few_examples
@given(samples, samples)
def test_ks_statistic_is_symmetric_and_equals_max_ecdf_distance(spark, first, second):
    def run_ks_test(baseline_values: list[float], batch_values: list[float]):
        baseline_df = create_small_dataframe(
            spark, [{"x": x} for x in baseline_values], "x double"
        )
        batch_df = create_small_dataframe(
            spark,
            [{"batch_id": 1, "x": x} for x in batch_values],
            "batch_id bigint, x double",
        )
        return (
            drift.drift_report(baseline_df, batch_df).select("ks_d", "p_value").first()
        )

    def ecdf(sample: list[float], threshold: float) -> float:
        return sum(x <= threshold for x in sample) / len(sample)

    result, swapped_result = run_concurrently(
        spark, lambda: run_ks_test(first, second), lambda: run_ks_test(second, first)
    )
    assert result == swapped_result
    assert result.ks_d == pytest.approx(
        max(abs(ecdf(first, x) - ecdf(second, x)) for x in first + second)
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.5]) | st.floats(0, 1)),
        min_size=10,
    )
)
def test_auc_equals_fraction_of_concordant_pairs(spark, users):
    labels, scores = zip((0, 0.5), (1, 0.5), *users)
    scored_rows = [
        {"churn": churn, "churn_prob": score} for churn, score in zip(labels, scores)
    ]
    result = evaluation.roc_auc(
        create_small_dataframe(spark, scored_rows, "churn int, churn_prob double"), []
    ).first()
    assert result.roc_auc == pytest.approx(pairwise_auc(scores, labels))
