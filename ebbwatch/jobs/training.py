"""Training jobs. Models are stored under ``models`` and run records under ``runs`` in the output directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.config import BoostingSettings, ForestSettings, PageNames
from ebbwatch.functions.sql import literal
from ebbwatch.models.explanation import RANKING_SCHEMA, rank_importances
from ebbwatch.models.forest import Forest
from ebbwatch.models.registry import ModelRegistry, Run, RunLog
from ebbwatch.models.training import FittedModel, TrainingSet, fit_forest, fit_model
from ebbwatch.models.validation import CrossValidation
from ebbwatch.operators import evaluation, features, records, snapshots
from ebbwatch.runtime import run_concurrently, materialize, create_small_dataframe
from ebbwatch.sources import storage
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.tables import write_table

log = logging.getLogger(__name__)


def get_model_registry(spark: SparkSession, output_dir: str) -> ModelRegistry:
    """Return the model registry stored under ``output_dir``."""
    return ModelRegistry(spark, storage.join(output_dir, "models"))


def get_run_log(spark: SparkSession, output_dir: str) -> RunLog:
    """Return the run log stored under ``output_dir``."""
    return RunLog(spark, storage.join(output_dir, "runs"))


def write_importances(spark: SparkSession, model: FittedModel, path: str) -> DataFrame:
    """Overwrite ``path`` with the model's feature importance ranking as CSV, and return the ranking."""
    ranking = rank_importances(spark, model.importances())
    write_csv(ranking.coalesce(1), path)
    return ranking


def read_importances(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature importance ranking written by ``write_importances``."""
    return read_csv(spark, path, RANKING_SCHEMA)


def train_model(
    labelled_df: DataFrame, output_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cross-validate the forest, refit it on all users and promote it to the live model.

    All columns except the key, the label and a few known non-feature columns are used as features.
    Also writes the feature ranking to ``importances`` and records the run. Returns the mean and standard
    deviation of each metric across folds.
    """
    spark = labelled_df.sparkSession
    registry = get_model_registry(spark, output_dir)
    label_counts = records.count_users_per_label(labelled_df)
    if None in label_counts:
        raise ValueError(
            f"{label_counts[None]} records lack a label of 0 or 1, or a finite feature"
        )
    log.info("training on these users per label: %s", label_counts)

    def compute_fold_metrics() -> DataFrame:
        scores = CrossValidation(labelled_df, settings).scores({"churn_prob": settings})
        return materialize(
            evaluation.compute_classification_metrics(
                scores, ["fold"], settings.threshold
            )
        )

    def refit() -> Forest:
        model = fit_model(TrainingSet.of(labelled_df), settings)
        write_importances(spark, model, storage.join(output_dir, "importances"))
        return registry.save(model.to_forest(spark))

    fold_metrics, forest = run_concurrently(spark, compute_fold_metrics, refit)
    summary = evaluation.summarize_folds(fold_metrics, []).first().asDict()
    get_run_log(spark, output_dir).record(
        [Run(settings, summary, registry.location(forest.run_id))]
    )
    registry.make_live(forest.run_id)
    log.info("model version %s is live: %s", forest.run_id, summary)
    return evaluation.summarize_metrics(fold_metrics)


def cross_validate(
    labelled_df: DataFrame, path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Write and return the out-of-fold probability and predicted class for each user."""
    scores = CrossValidation(labelled_df, settings).scores({"churn_prob": settings})
    prediction_expr = (
        f"int(churn_prob > {literal(float(settings.threshold))}) AS churn_pred"
    )
    return write_table(scores.selectExpr("*", prediction_expr), path)


def _summarize_folds(
    scores: DataFrame, group_cols: Sequence[str], threshold: float
) -> dict[tuple, dict]:
    fold_metrics = evaluation.compute_classification_metrics(
        scores, [*group_cols, "fold"], threshold
    )
    summaries = evaluation.summarize_folds(fold_metrics, group_cols).collect()
    return {row[: len(group_cols)]: row.asDict() for row in summaries}


def tune_forest(
    labelled_df: DataFrame,
    output_dir: str,
    depths: Sequence[int] = (3, 5, 8),
    leaf_sizes: Sequence[int] = (5, 20),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid-search depth and leaf size with cross-validation, record each run, and refit and save the best.

    The best model has the highest mean ROC-AUC, with ties going to the simplest. It is not promoted.
    """
    spark = labelled_df.sparkSession
    scores = CrossValidation(labelled_df, settings).grid_scores(
        settings, depths, leaf_sizes
    )
    summaries = _summarize_folds(
        scores, ["max_depth", "min_samples_leaf"], settings.threshold
    )
    runs = [
        Run(
            replace(settings, max_depth=depth, min_samples_leaf=leaf_size),
            summaries.get((depth, leaf_size), {}),
        )
        for depth, leaf_size in product(depths, leaf_sizes)
    ]

    def ranking_key(run: Run) -> tuple[float, int, int]:
        return (
            run.summary.get("roc_auc") or 0,
            -run.settings.max_depth,
            run.settings.min_samples_leaf,
        )

    best_run = max(runs, key=ranking_key)
    registry = get_model_registry(spark, output_dir)
    model_path = registry.location(
        registry.save(fit_forest(labelled_df, best_run.settings)).run_id
    )
    get_run_log(spark, output_dir).record(
        [
            run._replace(model_path=model_path) if run is best_run else run
            for run in runs
        ]
    )
    rows = [
        {
            "max_depth": run.settings.max_depth,
            "min_samples_leaf": run.settings.min_samples_leaf,
            "mean_auc": run.summary.get("roc_auc"),
            "std_auc": run.summary.get("roc_auc_std"),
            "best": run is best_run,
        }
        for run in runs
    ]
    schema = "max_depth int, min_samples_leaf int, mean_auc double, std_auc double, best boolean"
    return create_small_dataframe(spark, rows, schema)


def compare_with_boosting(
    labelled_df: DataFrame,
    output_dir: str,
    forest_settings: ForestSettings = ForestSettings(),
    boosting_settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Cross-validate boosted trees and the forest on the forest's folds, and record both as runs."""
    boosting_settings = replace(
        boosting_settings,
        cv_folds=forest_settings.cv_folds,
        threshold=forest_settings.threshold,
    )
    model_settings = {"forest_prob": forest_settings, "boosted_prob": boosting_settings}
    scores = CrossValidation(labelled_df, forest_settings).scores(model_settings)
    scores = write_table(scores, storage.join(output_dir, "boosting_scores"))
    unpivoted_df = scores.unpivot(
        ["fold", "churn"], list(model_settings), "model", "churn_prob"
    )
    summaries = _summarize_folds(unpivoted_df, ["model"], forest_settings.threshold)
    get_run_log(labelled_df.sparkSession, output_dir).record(
        [
            Run(settings, summaries.get((name,), {}))
            for name, settings in model_settings.items()
        ]
    )
    return scores


def retrain_challenger(
    baseline: DataFrame,
    batches: DataFrame,
    live_model: Forest,
    output_dir: str,
    held_out_pct: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a challenger on all usable baseline and batch records, excluding held-out users.

    The challenger is saved but not promoted. Writes both models' ROC-AUC on the held-out users to
    ``challenger_aucs`` and returns every record with both probabilities.
    """
    spark = baseline.sparkSession
    combined_df = (
        records.filter_usable_records(records.union_batches(baseline, batches))
        .filter("user_id IS NOT NULL")
        .withColumn(
            "held_out",
            F.expr(f"pmod(xxhash64({settings.seed}, user_id), 100) < {held_out_pct}"),
        )
    )
    challenger = fit_forest(
        combined_df.filter("NOT held_out").drop("held_out"), settings
    )
    scored_df = combined_df.select(
        "batch_id",
        "user_id",
        "churn",
        "held_out",
        live_model.probability().alias("old_prob"),
        challenger.probability().alias("new_prob"),
    )
    scores, _ = run_concurrently(
        spark,
        lambda: write_table(scored_df, storage.join(output_dir, "challenger_scores")),
        lambda: get_model_registry(spark, output_dir).save(challenger),
    )
    held_out_scores = scores.filter("held_out").selectExpr(
        "churn",
        "stack(2, 'live', old_prob, 'challenger', new_prob) AS (model, churn_prob)",
    )
    aucs = write_table(
        evaluation.roc_auc(held_out_scores, ["model"]),
        storage.join(output_dir, "challenger_aucs"),
    )
    log.info("held-out ROC-AUC: %s", {row.model: row.roc_auc for row in aucs.collect()})
    return scores


def backtest(
    events: DataFrame,
    output_dir: str,
    quantiles: tuple[float, float] = (0.6, 0.8),
    settings: ForestSettings = ForestSettings(),
    pages: PageNames = PageNames(),
) -> DataFrame:
    """Train at an earlier snapshot and score at a later one.

    Events after the later snapshot are excluded from training to prevent leakage. Writes the five
    classification metrics to ``backtest_metrics`` and returns the scored users.
    """
    train_ts, test_ts = snapshots.compute_exact_snapshots(events, quantiles)
    extra_aggs = {"in_training": f"min(ts) <= {literal(train_ts)}"}
    features_df = materialize(
        features.compute_features_at_snapshots(
            events, [train_ts, test_ts], pages, extra=extra_aggs
        )
    )
    train_events = events.filter(events.ts <= test_ts)
    train_df = materialize(
        features.with_labels(
            features_df.filter(features_df.snapshot_ts == train_ts),
            train_events,
            train_ts,
        )
    )
    model = fit_model(TrainingSet.of(train_df.drop("in_training")), settings)

    test_df = features.with_labels(
        features_df.filter(features_df.snapshot_ts == test_ts), events, test_ts
    )
    scores = model.score(test_df).select(
        "user_id", "in_training", "churn", "churn_prob"
    )
    scores = write_table(scores, storage.join(output_dir, "backtest_scores"))
    metrics = evaluation.compute_classification_metrics(scores, [], settings.threshold)
    log.info(
        "backtest: %s",
        write_table(metrics, storage.join(output_dir, "backtest_metrics")).first(),
    )
    return scores
