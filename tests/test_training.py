"""Tests for the training plans. Models are compared with a baseline that ranks users by days of inactivity."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from ebbwatch.config import ForestSettings
from ebbwatch.jobs.training import get_model_registry, get_run_log, train_model
from ebbwatch.models.linear import compute_odds_ratios
from ebbwatch.models.scoring import request_probabilities
from ebbwatch.models.segments import segment_users
from ebbwatch.plans import sql, training
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import FEATURES, METRICS
from ebbwatch.sources.tables import read_table
from tests.support import (
    collect_by_key,
    create_features_df,
    generate_learnable_records,
    pairwise_auc,
    record,
    rows,
    run_sql,
)

PLANS = (
    "train_churn_model",
    "cross_validated_scores",
    "fit_feature_importance",
    "tune_forest",
    "boosted_challenger",
    "eliminate_features",
    "retrain_challenger",
    "out_of_time_backtest",
    "behaviour_segments",
)


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, tmp_path_factory):
    """Run the plans in ``PLANS`` concurrently and return a future of each one's result and output directory."""

    def run_plan(name: str, output_dir: Path):
        options = {} if name == "eliminate_features" else {"output": str(output_dir)}
        return getattr(training, name)(spark, sample_dir, **options), output_dir

    with ThreadPoolExecutor(3) as pool:
        return {
            name: pool.submit(run_plan, name, tmp_path_factory.mktemp(name))
            for name in PLANS
        }


@pytest.fixture(scope="module")
def users(sample_dir):
    return (
        run_sql(sample_dir, "FROM baseline_features").to_pandas().set_index("user_id")
    )


@pytest.fixture(scope="module")
def silence_auc(users):
    return pairwise_auc(users.days_since_last_activity, users.churn)


def standardise_features(users) -> np.ndarray:
    values = users[list(FEATURES)].to_numpy(float)
    has_variance = np.ptp(values, axis=0) > 0
    return (
        has_variance
        * (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0), 1)
    )


def assert_stratified(fold_assignments, users) -> None:
    assert (
        fold_assignments.set_index("user_id")
        .churn.sort_index()
        .equals(users.churn.sort_index())
    )
    fold_sizes = fold_assignments.groupby(["churn", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [0, 1, 2]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    )


def read_csv_rows(csv_dir: Path) -> list[dict]:
    [part_file] = csv_dir.glob("*.csv")
    return list(csv.DictReader(part_file.read_text().splitlines()))


def test_training_saves_model_importances_and_run_log(outcomes, spark, silence_auc):
    result, output_dir = outcomes["train_churn_model"].result()
    summary = collect_by_key(result, "metric")
    assert list(summary) == list(METRICS) and {
        row.folds for row in summary.values()
    } == {3}
    assert summary["roc_auc"].mean >= silence_auc - 0.03

    forest = get_model_registry(spark, output_dir).live()
    assert forest.features == FEATURES
    assert (
        forest.nodes.tree_no.nunique() == 100 and 32 <= forest.nodes.node_no.max() < 64
    )
    assert sorted(
        row["feature"] for row in read_csv_rows(output_dir / "importances")
    ) == sorted(FEATURES)
    [run] = get_run_log(spark, output_dir).read().collect()
    assert (
        run[1:7] == ("RandomForest", 100, 5, 5, 3, 0.3)
        and Path(run.model_path).is_dir()
    )
    assert [run[metric] for metric in METRICS] == pytest.approx(
        [row.mean for row in summary.values()]
    )


def test_single_churner_yields_auc_for_only_one_fold(spark, tmp_path):
    labelled_df = create_features_df(
        spark, [*generate_learnable_records(9, churn=0), record("gone", churn=1)]
    )
    summary = collect_by_key(
        train_model(labelled_df, tmp_path, ForestSettings(n_estimators=3)), "metric"
    )
    assert summary["roc_auc"][1:] == (0.5, 0, 1)
    assert summary["recall"][1:] == (0, 0, 3)


def test_features_are_inferred_from_input_columns(spark, tmp_path):
    labelled_df = spark.range(90).selectExpr(
        "string(id) AS user_id",
        "id % 7 AS skips",
        "id AS null_days",
        "1D AS churn_score",
        "int(id > 60) AS churn",
    )
    train_model(labelled_df, tmp_path, ForestSettings(n_estimators=5, cv_folds=2))
    forest = get_model_registry(spark, tmp_path).live()
    assert forest.features == ("skips", "null_days")
    requests = create_small_dataframe(
        spark, [{"body": "{}"}, {"body": '{"null_days": 80}'}], "body string"
    )
    low_risk, high_risk = request_probabilities(requests, forest).collect()
    assert (low_risk.n_defaulted, high_risk.n_defaulted) == (
        2,
        1,
    ) and low_risk.churn_prob < high_risk.churn_prob


def test_training_rejects_null_labels_and_nan_features(spark, tmp_path):
    labelled_df = create_features_df(
        spark, [record("a"), record("b", churn=None), record("c", error_rate=np.nan)]
    )
    with pytest.raises(ValueError, match="2 records"):
        train_model(labelled_df, tmp_path)


def test_cross_validated_scores(outcomes, users, silence_auc):
    result, _ = outcomes["cross_validated_scores"].result()
    scores = result.toPandas()
    assert_stratified(scores, users)
    assert (
        scores.churn_prob.between(0, 1).all()
        and (scores.churn_pred == (scores.churn_prob > 0.3)).all()
    )
    assert pairwise_auc(scores.churn_prob, scores.churn) >= silence_auc - 0.03


def test_out_of_fold_auc_is_at_chance_for_random_labels(spark, tmp_path):
    noise_records = [
        values | {"churn": i % 2}
        for i, values in enumerate(generate_learnable_records(600))
    ]
    overfit_settings = ForestSettings(n_estimators=20, max_depth=12, min_samples_leaf=1)
    summary = collect_by_key(
        train_model(
            create_features_df(spark, noise_records), tmp_path, overfit_settings
        ),
        "metric",
    )
    assert summary["roc_auc"].mean == pytest.approx(0.5, abs=0.08)


def test_feature_importances_are_normalised_ranked_and_saved(outcomes, users):
    result, output_dir = outcomes["fit_feature_importance"].result()
    ranking = result.toPandas().sort_values("place")
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and ranking.importance.is_monotonic_decreasing
    )
    most_predictive = max(
        FEATURES, key=lambda name: abs(pairwise_auc(users[name], users.churn) - 0.5)
    )
    assert most_predictive in list(ranking.feature[:5])
    assert [row["feature"] for row in read_csv_rows(output_dir)] == list(
        ranking.feature
    )


def test_grid_search_logs_every_run_and_saves_best_model(outcomes, spark, silence_auc):
    result, output_dir = outcomes["tune_forest"].result()
    grid = collect_by_key(result, "max_depth", "min_samples_leaf")
    assert set(grid) == {
        (depth, leaf_size) for depth in (3, 5, 8) for leaf_size in (5, 20)
    }
    [best] = [row for row in grid.values() if row.best]
    assert (
        best.mean_auc
        == max(row.mean_auc for row in grid.values())
        >= silence_auc - 0.03
    )

    runs = collect_by_key(
        get_run_log(spark, output_dir).read(), "max_depth", "min_samples_leaf"
    )
    assert set(runs) == set(grid) and [
        key for key, run in runs.items() if run.model_path
    ] == [best[:2]]
    registry = get_model_registry(spark, output_dir)
    assert int(registry.load(1).nodes.node_no.max()).bit_length() - 1 == best.max_depth
    assert not registry.has_live_model()


def test_boosted_trees_and_forest_use_same_folds(outcomes, spark, users, silence_auc):
    result, output_dir = outcomes["boosted_challenger"].result()
    scores = result.toPandas()
    assert_stratified(scores, users)
    for prob_col in ("forest_prob", "boosted_prob"):
        assert scores[prob_col].between(0, 1).all()
        assert pairwise_auc(scores[prob_col], scores.churn) >= silence_auc - 0.05
    runs = collect_by_key(get_run_log(spark, output_dir).read(), "model_type")
    assert set(runs) == {"RandomForest", "GradientBoostedTrees"}
    assert all(0 < run[metric] <= 1 for run in runs.values() for metric in METRICS)


def test_feature_elimination_drops_least_important_features(outcomes, silence_auc):
    result, _ = outcomes["eliminate_features"].result()
    rounds = result.toPandas()
    remaining = set(FEATURES)
    assert rounds.groupby("round_no").size().to_dict() == {
        1: 23,
        2: 18,
        3: 13,
        4: 8,
        5: 3,
    }
    for round_no, round_df in rounds.groupby("round_no"):
        assert set(
            round_df.feature
        ) == remaining and round_df.importance.sum() == pytest.approx(1)
        assert (
            round_df.mean_auc.nunique() == 1
            and round_df.mean_auc.min() >= silence_auc - 0.05
        )
        least_important = set(
            round_df.sort_values(["importance", "feature"]).feature[
                : 5 if round_no < 5 else 0
            ]
        )
        assert set(round_df.feature[round_df.dropped]) == least_important
        remaining -= least_important


def test_challenger_is_evaluated_on_holdout_users(outcomes, spark, sample_dir):
    result, output_dir = outcomes["retrain_challenger"].result()
    scores = result.toPandas()
    valid_rows_sql = f"""FROM ({sql.statement("shared/stacked_batches")})
        WHERE user_id IS NOT NULL AND churn IN (0, 1) AND {sql.statement("shared/all_finite")}"""
    assert len(scores) == len(run_sql(sample_dir, valid_rows_sql))
    held_out_by_user = scores.groupby("user_id").held_out
    assert (
        held_out_by_user.nunique().max() == 1
        and 0.15 <= held_out_by_user.first().mean() <= 0.25
    )

    holdout = scores[scores.held_out]
    live_auc, challenger_auc = (
        pairwise_auc(holdout[name], holdout.churn) for name in ("old_prob", "new_prob")
    )
    assert challenger_auc >= live_auc - 0.03
    reported_aucs = dict(
        rows(read_table(spark, output_dir / "challenger_aucs"), "model", "roc_auc")
    )
    assert reported_aucs == pytest.approx(
        {"live": live_auc, "challenger": challenger_auc}
    )
    registry = get_model_registry(spark, output_dir)
    assert registry.versions() == [1] and not registry.has_live_model()


def test_out_of_time_backtest(outcomes, spark, sample_dir):
    result, output_dir = outcomes["out_of_time_backtest"].result()
    scores = result.toPandas().set_index("user_id")
    test_set = (
        run_sql(sample_dir, sql.statement("build_user_features"))
        .to_pandas()
        .set_index("user_id")
    )
    populations = run_sql(sample_dir, sql.statement("snapshot_quantiles")).to_pandas()
    assert scores.churn.sort_index().equals(test_set.churn.sort_index())
    assert scores.in_training.sum() == populations.set_index("quantile_pct").users[60]

    auc = pairwise_auc(scores.churn_prob, scores.churn)
    assert auc >= pairwise_auc(test_set.days_since_last_activity, test_set.churn) - 0.05
    assert read_table(
        spark, output_dir / "backtest_metrics"
    ).first().roc_auc == pytest.approx(auc)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_logistic_regression_converges_to_zero_gradient(spark, request, data):
    data_dir = request.getfixturevalue(data)
    odds_ratios = dict(rows(training.logistic_baseline(spark, data_dir)))
    users = run_sql(data_dir, "FROM baseline_features").to_pandas()
    values = standardise_features(users)
    labels = users.churn.to_numpy()
    coefs = np.log([odds_ratios[name] for name in FEATURES])

    residuals = 1 / (1 + np.exp(-values @ coefs) / odds_ratios["intercept"]) - labels
    weighted_residuals = residuals / (2 * np.bincount(labels)[labels])
    assert [
        *(weighted_residuals @ values + 0.01 * coefs),
        weighted_residuals.sum(),
    ] == pytest.approx([0] * 24, abs=1e-10)
    assert all(
        odds_ratios[name] == 1 for name in FEATURES if users[name].nunique() == 1
    )


def test_odds_ratios_are_empty_for_single_class_input(spark):
    assert compute_odds_ratios(
        create_features_df(spark, generate_learnable_records(5, churn=1))
    ).isEmpty()


def converged_k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    for iteration in range(200):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if iteration < 5:
            sampled_idx = rng.choice(
                len(points), p=sq_distances.min(axis=1) / sq_distances.min(axis=1).sum()
            )
            centroids = np.vstack([centroids, points[sampled_idx]])
        else:
            assignments = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in set(assignments)]
            )
    return sq_distances.min(axis=1).sum()


def test_segmentation_converges_near_reference_k_means_cost(outcomes, spark, users):
    result, output_dir = outcomes["behaviour_segments"].result()
    actual = result.toPandas().set_index("user_id")
    actual, points = actual.loc[users.index], standardise_features(users)
    centroids = np.array(
        [points[actual.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert (actual.distance**2).sum() <= 1.2 * min(
        converged_k_means_cost(points, seed) for seed in range(10)
    )
    churn_by_segment = users.churn.groupby(actual.segment)
    assert list(actual.segment_users) == list(churn_by_segment.transform("size"))
    assert list(actual.segment_churn_rate) == pytest.approx(
        list(churn_by_segment.transform("mean"))
    )
    saved_centroids = (
        read_table(spark, output_dir).orderBy("segment", "input_no").toPandas()
    )
    assert saved_centroids.segment_mean.to_numpy() == pytest.approx(
        centroids.ravel(), abs=1e-9
    )


@pytest.mark.parametrize("kinds", [1, 2, 6])
def test_segment_count_is_limited_to_distinct_feature_vectors(spark, kinds):
    records = [
        record(f"u{i}", i // kinds % 2, total_events=9 ** (i % kinds))
        for i in range(4 * kinds)
    ]
    assignments = segment_users(create_features_df(spark, records)).users.collect()
    assert {row.segment for row in assignments} == set(range(kinds))
    assert all(row[2:] == pytest.approx((0, 4, 0.5)) for row in assignments)
