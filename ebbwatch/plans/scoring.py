"""Plans for scoring with the live model and explaining its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.time import WEEK_MS
from ebbwatch.jobs import scoring
from ebbwatch.models import explanation, what_if
from ebbwatch.models.forest import Forest
from ebbwatch.models.scoring import (
    RESULT_COLUMNS,
    get_top_at_risk_paid_users,
    compute_risk_migration,
)
from ebbwatch.operators.features import FEATURE_INPUT_COLUMNS
from ebbwatch.operators.requests import deduplicate_requests, audit_request_fields
from ebbwatch.operators.snapshots import get_latest_snapshot
from ebbwatch.plans.inputs import DataFolder, open_data_folder, resolve_output_path
from ebbwatch.runtime import run_concurrently, materialize, ensure_parallelism
from ebbwatch.sources.csv_files import write_csv


def _load_events_and_model(data: DataFolder) -> tuple[DataFrame, Forest]:
    events, forest = run_concurrently(
        data.spark, lambda: data.stored_events(*FEATURE_INPUT_COLUMNS), data.live_model
    )
    return events, forest


def score_request_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every stored request, returning its predicted class, probability and decision."""
    data = open_data_folder(spark, data_dir)
    requests = data.table("score_requests")
    responses = scoring.score_requests(
        requests, data.live_model(), resolve_output_path(spark, output)
    )
    return responses.select("request_id", *RESULT_COLUMNS)


def score_feature_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the new batches, defaulting missing features to 0."""
    data = open_data_folder(spark, data_dir)
    forest = data.live_model()
    path = resolve_output_path(spark, output)
    return scoring.score_batches(data.batches(), forest, path).drop("run_id")


def score_current_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every user in the logs on their features as of the latest event."""
    events, forest = _load_events_and_model(open_data_folder(spark, data_dir))
    return scoring.score_current_users(
        events, forest, resolve_output_path(spark, output)
    ).drop("run_id")


def top_at_risk_paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 recently active paid users most likely to churn."""
    events, forest = _load_events_and_model(open_data_folder(spark, data_dir))
    return get_top_at_risk_paid_users(events, get_latest_snapshot(events), forest)


def weekly_risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who changed risk band in the last week, to size the next campaign."""
    events, forest = _load_events_and_model(open_data_folder(spark, data_dir))
    snapshot_ts = get_latest_snapshot(events)
    return compute_risk_migration(events, snapshot_ts - WEEK_MS, snapshot_ts, forest)


def request_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or malformed features in requests, and request fields that the model ignores."""
    data = open_data_folder(spark, data_dir)
    requests = deduplicate_requests(data.table("score_requests"))
    return audit_request_fields(requests, data.live_scaler().features)


def stored_model_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each stored model's features by mean decrease in impurity, and write the ranking as CSV."""
    data = open_data_folder(spark, data_dir)
    ranking = materialize(
        explanation.compute_stored_model_importances(*data.model_tables())
    )
    write_csv(
        ranking.coalesce(1).sortWithinPartitions("run_id", "place"),
        resolve_output_path(spark, output),
    )
    return ranking


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each baseline user's score the most."""
    data = open_data_folder(spark, data_dir)
    return explanation.compute_top_contributions(
        ensure_parallelism(data.baseline()), data.live_model()
    )


def defaulted_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much scores change when a caller omits a feature and it silently defaults to 0."""
    data = open_data_folder(spark, data_dir)
    return explanation.compute_ablation_impact(
        ensure_parallelism(data.baseline()), data.live_model()
    )


def what_if_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how mean churn risk and decisions change as each feature varies over its full range."""
    data = open_data_folder(spark, data_dir)
    return what_if.compute_what_if_curves(
        ensure_parallelism(data.baseline()), data.live_model()
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the live model's ROC-AUC when each feature is permuted."""
    data = open_data_folder(spark, data_dir)
    return explanation.compute_permutation_importance(
        data.baseline(), data.live_model()
    )
