"""Tests for stored forests: tree traversal, export from a fitted model, and the model registry."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from ebbwatch.config import ForestSettings
from ebbwatch.functions.numbers import to_double_array
from ebbwatch.models import forest as forest_module
from ebbwatch.models.explanation import compute_stored_model_importances
from ebbwatch.models.forest import Forest, iter_forest_batches
from ebbwatch.models.registry import ModelRegistry
from ebbwatch.models.training import TrainingSet, fit_forest, fit_model
from ebbwatch.models.what_if import FEATURE_RANGES, FeatureRange, compute_what_if_curves
from ebbwatch.plans import inputs, monitoring, scoring, sql
from ebbwatch.schema import FEATURE_TABLE_SCHEMA, FEATURES
from tests.support import (
    assert_same_table,
    collect_by_key,
    create_features_df,
    generate_learnable_records,
    pairwise_auc,
    record,
    rows,
    run_sql,
    stopping_before,
    make_decision_stump,
    write_parquet,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=12, max_depth=4)


def predict_by_tree_traversal(forest: Forest, values: np.ndarray) -> np.ndarray:
    scaled = (values - forest.scaler.means) / forest.scaler.scales
    nodes = {(node.tree_no, node.node_no): node for node in forest.nodes.itertuples()}

    def predict_subtree(tree_no: int, node_no: int):
        node = nodes[tree_no, node_no]
        if node.is_leaf:
            return np.full(
                len(values), node.weight_churn / (node.weight_stay + node.weight_churn)
            )
        goes_left = scaled[:, node.input_no] <= node.cut
        return np.where(
            goes_left,
            predict_subtree(tree_no, 2 * node_no),
            predict_subtree(tree_no, 2 * node_no + 1),
        )

    return np.mean(
        [predict_subtree(tree_no, 1) for tree_no in set(forest.nodes.tree_no)], axis=0
    )


def test_substitution_effects_and_contributions_match_reference_traversal(
    spark, awkward_dir
):
    catalog = inputs.open_data_folder(spark, awkward_dir)
    forest = catalog.live_model()
    vectors_df = catalog.baseline().selectExpr(
        f"{to_double_array(forest.features)} AS own"
    )
    explanation_cols = forest.substitution_effects(
        "own", "reverse(own)"
    ), forest.contributions("own")
    values, effects, contributions = map(
        np.array, zip(*vectors_df.select("own", *explanation_cols).collect())
    )

    expected = predict_by_tree_traversal(forest, values)
    assert effects[:, 0] == pytest.approx(expected)
    for input_no in range(len(FEATURES)):
        substituted = values.copy()
        substituted[:, input_no] = values[:, -1 - input_no]
        assert effects[:, 1 + input_no] == pytest.approx(
            predict_by_tree_traversal(forest, substituted) - expected
        )
    base_values = predict_by_tree_traversal(forest.cut_back(0), values)
    assert base_values + contributions[:, 1:].sum(axis=1) == pytest.approx(expected)


def test_permutation_importance_approximates_mean_over_repeated_permutations(
    spark, sample_dir
):
    importances = collect_by_key(
        scoring.permutation_importance(spark, sample_dir), "feature"
    )
    catalog = inputs.open_data_folder(spark, sample_dir)
    forest = catalog.live_model()
    users = catalog.baseline().toPandas()
    values = users[list(forest.features)].to_numpy(float)
    rng = np.random.default_rng(0)
    base_auc = pairwise_auc(
        predict_by_tree_traversal(forest, values).round(9), users.churn
    )

    assert set(importances) == set(FEATURES)
    for input_no, feature in enumerate(forest.features):
        permuted = np.tile(values, (8, 1))
        permuted[:, input_no] = np.concatenate(
            [rng.permutation(values[:, input_no]) for _ in range(8)]
        )
        aucs = [
            pairwise_auc(scores, users.churn)
            for scores in np.split(predict_by_tree_traversal(forest, permuted), 8)
        ]
        assert importances[feature].base_auc == pytest.approx(base_auc)
        assert importances[feature].auc_drop == pytest.approx(
            base_auc - np.mean(aucs), abs=0.5 / len(users) ** 0.5
        )


def test_constant_feature_has_zero_permutation_importance(spark, awkward_dir):
    importances = collect_by_key(
        scoring.permutation_importance(spark, awkward_dir), "feature"
    )
    assert importances["help_page_views"].auc_drop == 0


@pytest.fixture(scope="module")
def records(spark):
    return create_features_df(spark, generate_learnable_records(400))


@pytest.fixture(scope="module")
def fitted(records):
    return fit_model(TrainingSet.of(records), SMALL_FOREST_SETTINGS)


def test_reloaded_model_matches_fitted_scores_and_importances(
    spark, records, fitted, tmp_path
):
    ModelRegistry(spark, tmp_path).install(fitted.to_forest(spark))
    registry = ModelRegistry(spark, tmp_path)

    score_pairs = (
        fitted.score(records)
        .select("churn_prob", registry.live().probability())
        .collect()
    )
    assert [row[1] for row in score_pairs] == pytest.approx(
        [row[0] for row in score_pairs], abs=1e-12
    )
    stored_importances = dict(
        rows(
            compute_stored_model_importances(*registry.tables()),
            "feature",
            "importance",
        )
    )
    assert stored_importances == pytest.approx(fitted.importances(), abs=1e-9)
    assert stored_importances["error_rate"] == 0


def test_fit_depends_on_seed_but_not_row_order(records, fitted):
    reordered = TrainingSet.of(records.orderBy("total_listen_time").repartition(3))
    assert fit_model(reordered, SMALL_FOREST_SETTINGS).importances() == pytest.approx(
        fitted.importances()
    )
    assert fit_model(
        reordered, replace(SMALL_FOREST_SETTINGS, seed=7)
    ).importances() != pytest.approx(fitted.importances())


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_gives_zero_probability(spark, records, label):
    model = fit_model(TrainingSet.of(records.where(f"churn = {label}")))
    scores_df = model.score(records).select(
        "churn_prob", model.to_forest(spark).probability()
    )
    assert set(scores_df.collect()) == {(0, 0)}
    assert set(model.importances().values()) == {0}


@pytest.mark.parametrize(
    "moment", ["model_inputs/step=2", "forest_nodes/step=2", "decisions/step=1"]
)
def test_interrupted_promotion_keeps_previous_model_live(spark, tmp_path, moment):
    registry = ModelRegistry(spark, tmp_path)
    registry.install(make_decision_stump("total_events", 1, 0.1, 0.2))
    with stopping_before(moment):
        registry.install(make_decision_stump("total_events", 2, 0.1, 0.2))
    assert registry.live().nodes.cut.max() == 1
    registry.install(make_decision_stump("total_events", 3, 0.1, 0.2))
    assert registry.live().nodes.cut.max() == 3


def test_extreme_and_non_finite_values_do_not_break_fit_or_mask_features(spark):
    outliers = [
        record("a", total_listen_time=np.inf, error_rate=1e300),
        record("b", paid_ratio=np.nan),
    ]
    model = fit_model(
        TrainingSet.of(
            create_features_df(spark, [*generate_learnable_records(400), *outliers])
        ),
        SMALL_FOREST_SETTINGS,
    )
    importances = model.importances()
    assert max(importances, key=importances.get) == "days_since_last_activity"
    assert importances["total_listen_time"] > 0


def test_load_accepts_non_contiguous_input_numbers(spark):
    tables = make_decision_stump("active_days", 1, 0.25, 0.75).to_tables(
        spark, run_id=1
    )
    forest = Forest.load(
        *(df.withColumn("input_no", 2 * df.input_no + 1) for df in tables)
    )
    assert (
        create_features_df(spark, [record("a", active_days=2)])
        .select(forest.probability())
        .first()[0]
        == 0.75
    )


def test_splitting_forest_into_tree_groups_preserves_results(
    spark, awkward_dir, monkeypatch
):
    catalog = inputs.open_data_folder(spark, awkward_dir)

    def compute_explanations() -> np.ndarray:
        forest = catalog.live_model()
        vectors_df = (
            catalog.baseline()
            .orderBy("user_id")
            .selectExpr(f"{to_double_array(forest.features)} AS own")
        )
        explanation_cols = forest.contributions("own"), forest.substitution_effects(
            "own", "reverse(own)"
        )
        return np.array(vectors_df.select(*explanation_cols).collect())

    single_group_result = compute_explanations()
    monkeypatch.setattr(
        forest_module, "GROUP_NODES", len(catalog.live_model().nodes) // 3
    )
    assert (
        len(catalog.live_model().tree_groups) > 1
        and len(list(iter_forest_batches(*catalog.model_tables()))) > 1
    )
    assert compute_explanations() == pytest.approx(single_group_result)
    expected = run_sql(awkward_dir, sql.statement("compare_stored_models"))
    assert_same_table(monitoring.compare_stored_models(spark, awkward_dir), expected)


def test_seeded_fit_is_independent_of_file_layout_and_parallelism(
    spark, tmp_path, monkeypatch
):
    training_records = generate_learnable_records(12_000)
    write_parquet(
        tmp_path / "one" / "all.parquet", training_records, FEATURE_TABLE_SCHEMA
    )
    for part in range(3):
        write_parquet(
            tmp_path / "three" / f"{part}.parquet",
            training_records[::-1][part::3],
            FEATURE_TABLE_SCHEMA,
        )
    single_file_forest = fit_forest(
        spark.read.parquet(str(tmp_path / "one")), SMALL_FOREST_SETTINGS
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    multi_file_forest = fit_forest(
        session.read.parquet(str(tmp_path / "three")), SMALL_FOREST_SETTINGS
    )
    assert (
        multi_file_forest.scaler == single_file_forest.scaler
        and multi_file_forest.nodes.equals(single_file_forest.nodes)
    )


def test_depth_pruned_forest_matches_shallow_fit(spark, records, fitted):
    shallow_forest = fit_forest(records, replace(SMALL_FOREST_SETTINGS, max_depth=2))
    score_pairs = records.select(
        fitted.to_forest(spark).cut_back(2).probability(), shallow_forest.probability()
    ).collect()
    assert [row[0] for row in score_pairs] == pytest.approx(
        [row[1] for row in score_pairs], abs=1e-12
    )


def test_what_if_curves_match_brute_force_scoring(spark, awkward_dir):
    catalog = inputs.open_data_folder(spark, awkward_dir)
    forest = catalog.live_model()
    curves = scoring.what_if_curves(spark, awkward_dir).toPandas()
    values = catalog.baseline().toPandas()[list(forest.features)].to_numpy(float)
    assert curves.groupby("feature").size().to_dict() == {
        f: len(r.values()) for f, r in FEATURE_RANGES.items()
    }
    for point in curves[
        (curves.step_no < 12) | (curves.step_no % 97 == 0)
    ].itertuples():
        substituted = values.copy()
        substituted[:, forest.features.index(point.feature)] = point.value
        probabilities = predict_by_tree_traversal(forest, substituted)
        assert point.value == FEATURE_RANGES[point.feature].values()[point.step_no]
        assert point.mean_prob == pytest.approx(probabilities.mean())
        assert point.churned_users == (probabilities.round(9) >= 0.5).sum()


def test_what_if_split_and_churn_thresholds_are_inclusive(spark):
    feature_ranges = {
        "error_rate": FeatureRange(1, per_unit=4),
        "is_paid": FeatureRange(1),
    }
    curves_df = compute_what_if_curves(
        create_features_df(spark, [record("a")]),
        make_decision_stump("error_rate", 0.25, 0.2, 0.5),
        feature_ranges,
    )
    assert rows(curves_df, "feature", "value", "churned_users") == [
        *(("error_rate", step / 4, int(step > 1)) for step in range(5)),
        *(("is_paid", value, 0) for value in (0, 1)),
    ]
