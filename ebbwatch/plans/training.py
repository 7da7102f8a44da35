"""Plans for training the random forest churn model and running related experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import training
from ebbwatch.jobs.end_to_end import ChurnWorkflow
from ebbwatch.models import linear, segments, validation
from ebbwatch.models.training import TrainingSet, fit_model
from ebbwatch.operators.features import FEATURE_INPUT_COLUMNS
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.sources.tables import write_table


def train_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the forest, refit it on all users, and save the model, importances and run metadata."""
    data = open_data_folder(spark, data_dir)
    return training.train_model(data.baseline(), resolve_output_path(spark, output))


def cross_validated_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an out-of-fold churn score for every user."""
    data = open_data_folder(spark, data_dir)
    return training.cross_validate(data.baseline(), resolve_output_path(spark, output))


def fit_feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the forest on all users, and write its ranked feature importances as CSV."""
    data = open_data_folder(spark, data_dir)
    model = fit_model(TrainingSet.of(data.baseline()))
    return training.write_importances(spark, model, resolve_output_path(spark, output))


def logs_to_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: clean logs, build features, train, and score users at the latest snapshot."""
    data = open_data_folder(spark, data_dir)
    workflow = ChurnWorkflow(
        spark, data.log_files(), resolve_output_path(spark, output)
    )
    return workflow.run().drop("snapshot_ts", "run_id")


def logs_to_evaluated_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the logs, build features, cross-validate and refit; report counts, metrics and importances."""
    data = open_data_folder(spark, data_dir)
    return ChurnWorkflow(
        spark, data.log_files(), resolve_output_path(spark, output), evaluate=True
    ).model_report()


def retrain_challenger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on all labelled records, and compare with the live model on held-out users."""
    data = open_data_folder(spark, data_dir)
    return training.retrain_challenger(
        data.baseline(),
        data.batches(),
        data.live_model(),
        resolve_output_path(spark, output),
    )


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train at an earlier snapshot and test at a later one, to measure model decay."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events(*FEATURE_INPUT_COLUMNS)
    return training.backtest(events, resolve_output_path(spark, output))


def tune_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth and leaf size by cross-validation, and save the best forest."""
    data = open_data_folder(spark, data_dir)
    return training.tune_forest(data.baseline(), resolve_output_path(spark, output))


def boosted_challenger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare gradient-boosted trees with the random forest on the same folds."""
    data = open_data_folder(spark, data_dir)
    return training.compare_with_boosting(
        data.baseline(), resolve_output_path(spark, output)
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each feature's churn odds ratio."""
    data = open_data_folder(spark, data_dir)
    return linear.compute_odds_ratios(data.baseline())


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination, five features per round, to find how many the forest needs."""
    data = open_data_folder(spark, data_dir)
    return validation.eliminate_features(data.baseline())


def behaviour_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into six behavioural segments, and write the centroids and scaling parameters."""
    data = open_data_folder(spark, data_dir)
    segmentation = segments.segment_users(data.baseline())
    write_table(segmentation.means, resolve_output_path(spark, output))
    return segmentation.users
