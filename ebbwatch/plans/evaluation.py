"""Plans that evaluate previous training runs using their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.experiments import record_promotions, record_runs
from ebbwatch.operators import (
    bootstrap,
    calibration,
    evaluation,
    significance,
    sketches,
)
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources.tables import write_table


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and the five evaluation metrics for each run and fold."""
    data = open_data_folder(spark, data_dir)
    return evaluation.compute_fold_metrics(
        data.table("holdout_scores"), data.table("training_runs")
    )


def record_training_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each run's parameters and the mean and spread of its metrics in the experiment log."""
    data = open_data_folder(spark, data_dir)
    return record_runs(
        data.table("training_runs"),
        data.table("holdout_scores"),
        resolve_output_path(spark, output),
    )


def promotion_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record the champion after each run, promoting any run that is no worse than the current champion."""
    data = open_data_folder(spark, data_dir)
    output_path = resolve_output_path(spark, output)
    return record_promotions(
        data.table("training_runs"), data.table("holdout_scores"), output_path
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at each decision threshold and flag the one with the best F1."""
    data = open_data_folder(spark, data_dir)
    return evaluation.sweep_thresholds(data.table("holdout_scores"), ["run_id"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points on each run's ROC and precision-recall curves."""
    data = open_data_folder(spark, data_dir)
    return evaluation.compute_roc_curve(data.table("holdout_scores"), ["run_id"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates, since class weights distort calibration."""
    data = open_data_folder(spark, data_dir)
    return evaluation.compute_calibration_bins(data.table("holdout_scores"), ["run_id"])


def calibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each fold's scores using the other folds, and write each run's isotonic calibration curve."""
    scores = open_data_folder(spark, data_dir).table("holdout_scores")
    curves = calibration.fit_isotonic_regression(
        evaluation.count_labels_by_score(scores, ["run_id"]), ["run_id"]
    )
    calibrated, _ = run_concurrently(
        spark,
        lambda: calibration.cross_calibrate(scores),
        lambda: write_table(curves, resolve_output_path(spark, output)),
    )
    return calibrated.select(
        "run_id", "user_id", "fold", "churn", "churn_prob", "calibrated_prob"
    )


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the churners captured per score decile, highest risk first."""
    data = open_data_folder(spark, data_dir)
    return evaluation.compute_lift_deciles(data.table("holdout_scores"), ["run_id"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC in a single pass using bounded-size quantile sketches."""
    data = open_data_folder(spark, data_dir)
    return sketches.estimate_auc(data.table("holdout_scores"), ["run_id"])


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's ROC-AUC to distinguish improvements from noise."""
    data = open_data_folder(spark, data_dir)
    return bootstrap.bootstrap_auc_intervals(data.table("holdout_scores"))


def paired_auc_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run's ROC-AUC differs from the previous run's on the users that both scored."""
    data = open_data_folder(spark, data_dir)
    return significance.run_paired_auc_tests(data.table("holdout_scores"))
