"""Tests for classification metrics, bootstrap intervals, and the training run and promotion logs."""

from __future__ import annotations

import numpy as np
import pytest

from ebbwatch.jobs.experiments import record_promotions, record_runs
from ebbwatch.operators import evaluation
from ebbwatch.operators.bootstrap import bootstrap_auc_intervals
from ebbwatch.plans import sql
from ebbwatch.plans.evaluation import bootstrap_auc_interval
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import METRICS
from ebbwatch.sources.catalog import Catalog
from tests.support import assert_same_table, collect_by_key, pairwise_auc, run_sql

SCORES = [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.5), (1, 0.3), (0, 0.1), (1, None)]


@pytest.mark.parametrize(
    "threshold, expected",
    [
        (0.3, (2, 2, 1, 1, 1 / 2, 1 / 2, 2 / 3, 4 / 7)),
        (0.5, (2, 1, 1, 2, 2 / 3, 2 / 3, 2 / 3, 2 / 3)),
        (0.9, (0, 0, 3, 3, 1 / 2, 0, 0, 0)),
    ],
)
def test_metrics_use_exclusive_threshold(spark, threshold, expected):
    users = [{"churn": churn, "churn_prob": score} for churn, score in SCORES]
    scores_df = create_small_dataframe(spark, users, "churn int, churn_prob double")
    metrics = evaluation.compute_classification_metrics(
        scores_df, [], threshold
    ).first()
    assert tuple(metrics) == pytest.approx((*expected, 13 / 18))


def test_auc_summary_skips_folds_with_null_auc(spark):
    folds = [dict.fromkeys(METRICS, 0.5) | {"roc_auc": auc} for auc in (0.6, 0.8, None)]
    fold_metrics_df = create_small_dataframe(
        spark, folds, ", ".join(f"{metric} double" for metric in METRICS)
    )
    summary = collect_by_key(evaluation.summarize_metrics(fold_metrics_df), "metric")
    assert summary["roc_auc"][1:] == pytest.approx((0.7, 0.1, 2))
    assert summary["recall"][1:] == (0.5, 0, 3)


def reference_delong(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    pairwise_wins = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1
    ) / 2
    variance = sum(
        pairwise_wins.mean(axis=1 - axis).var(ddof=1) / pairwise_wins.shape[axis]
        for axis in (0, 1)
    )
    return pairwise_wins.mean(), variance**0.5


def test_bootstrap_intervals_agree_with_delong_intervals(spark, sample_dir):
    intervals = collect_by_key(bootstrap_auc_interval(spark, sample_dir), "run_id")
    scores_by_run = (
        run_sql(sample_dir, "FROM holdout_scores")
        .to_pandas()
        .dropna()
        .groupby("run_id")
    )
    assert set(intervals) == set(scores_by_run.groups)
    for run_id, run_scores in scores_by_run:
        auc, std_error = reference_delong(
            run_scores.churn_prob.to_numpy(), run_scores.churn.to_numpy()
        )
        actual = intervals[run_id]
        assert (actual.users, actual.roc_auc) == (len(run_scores), pytest.approx(auc))
        assert actual.auc_low == pytest.approx(auc - 1.96 * std_error, abs=std_error)
        assert actual.auc_high == pytest.approx(auc + 1.96 * std_error, abs=std_error)


def test_bootstrap_aggregates_blocks_correctly_regardless_of_partitioning(
    spark, awkward_dir
):
    scores_df = Catalog(spark, awkward_dir).table("holdout_scores")
    intervals = collect_by_key(
        bootstrap_auc_intervals(scores_df, block_size=32), "run_id"
    )
    assert (
        collect_by_key(
            bootstrap_auc_intervals(scores_df.repartition(5), block_size=32), "run_id"
        )
        == intervals
    )

    run_scores = scores_df.where("run_id = 4").dropna().toPandas()
    assert intervals[4].roc_auc == pytest.approx(
        pairwise_auc(run_scores.churn_prob, run_scores.churn)
    )
    assert intervals[2][2:] == (None, None, None)
    assert intervals[6][2:] == (0.5, 0.5, 0.5)


@pytest.mark.parametrize(
    "record, name",
    [(record_runs, "record_training_runs"), (record_promotions, "promotion_history")],
)
def test_incremental_recording_adds_each_run_once(
    spark, awkward_dir, tmp_path, record, name
):
    runs_df, scores_df = (
        Catalog(spark, awkward_dir).table(t)
        for t in ("training_runs", "holdout_scores")
    )
    record(runs_df.where("run_id <= 4"), scores_df, tmp_path)
    record(runs_df, scores_df, tmp_path)
    assert_same_table(
        record(runs_df, scores_df, tmp_path), run_sql(awkward_dir, sql.statement(name))
    )
