"""Tests that deep forests cache node IDs between levels and limit concurrent fits when caches are large."""

from __future__ import annotations

from dataclasses import replace

from ebbwatch.config import ForestSettings
from ebbwatch.models import training
from ebbwatch.models.training import ROWS_PER_PARTITION, TrainingSet, fit_model
from ebbwatch.runtime import MAX_CONCURRENT_JOBS
from tests.support import create_features_df, generate_learnable_records

DEEP_FOREST_SETTINGS = ForestSettings(n_estimators=5, max_depth=8)


def test_caching_node_ids_produces_identical_trees(spark, monkeypatch):
    training_set = TrainingSet.of(
        create_features_df(spark, generate_learnable_records(400))
    )
    cached_model = fit_model(training_set, DEEP_FOREST_SETTINGS)
    assert cached_model.ensemble.getCacheNodeIds()

    monkeypatch.setattr(training, "MAX_WALKED_DEPTH", DEEP_FOREST_SETTINGS.max_depth)
    uncached_model = fit_model(training_set, DEEP_FOREST_SETTINGS)
    assert not uncached_model.ensemble.getCacheNodeIds()
    assert cached_model.to_forest(spark).nodes.equals(
        uncached_model.to_forest(spark).nodes
    )


def test_deep_fit_concurrency_decreases_with_training_set_size(spark):
    training_set = TrainingSet.of(
        create_features_df(spark, generate_learnable_records(10))
    )
    row_capacity = spark.sparkContext.defaultParallelism * ROWS_PER_PARTITION
    concurrent_fits = [
        replace(training_set, size=size).fits_at_once(DEEP_FOREST_SETTINGS.max_depth)
        for size in (0, row_capacity // 3, 9 * row_capacity)
    ]
    assert concurrent_fits == [MAX_CONCURRENT_JOBS, 3, 1]
