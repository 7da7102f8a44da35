"""Plans that derive snapshots, labels and features from the event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.config import SNAPSHOT_QUANTILE
from ebbwatch.jobs.deliveries import merge_deliveries
from ebbwatch.jobs.features import backfill_features, build_features, refresh_features
from ebbwatch.operators import history, sketches, snapshots, taste
from ebbwatch.operators.cleaning import filter_rows_with_user_id
from ebbwatch.operators.features import FEATURE_INPUT_COLUMNS
from ebbwatch.operators.measures import DEFAULT_MEASURES, Measure, compute_user_measures
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.runtime import ensure_parallelism
from ebbwatch.sources import storage
from ebbwatch.sources.json_lines import parse_lines
from ebbwatch.sources.tables import is_table_complete, write_table


def build_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user with 23 features as of the snapshot and the churn label."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events(*FEATURE_INPUT_COLUMNS)
    features, _ = build_features(events, resolve_output_path(spark, output))
    return features


def taste_and_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist diversity and advert reaction features for each user."""
    data = open_data_folder(spark, data_dir)
    return taste.compute_taste_and_offer_features(
        *data.events_and_snapshot("user_id", "ts", "page", "artist")
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users as churned if inactive after the snapshot, and include the supporting timestamps and counts."""
    data = open_data_folder(spark, data_dir)
    return snapshots.compute_churn_labels(*data.events_and_snapshot("user_id", "ts"))


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the churn labels invalidated by later deliveries to measure label stability."""
    data = open_data_folder(spark, data_dir)
    events, snapshot = data.events_and_snapshot("user_id", "ts")
    delivered_events = filter_rows_with_user_id(
        parse_lines(ensure_parallelism(data.table("inbox_lines")))
    )
    return snapshots.find_label_revisions(events, delivered_events, snapshot)


def snapshot_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Compare user counts and churn rates across candidate snapshot quantiles."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events("user_id", "ts")
    snapshot_times = snapshots.compute_exact_snapshots(
        events, [percent / 100 for percent in percents]
    )
    return snapshots.compute_snapshot_outcomes(
        events, dict(zip(percents, snapshot_times))
    )


def approx_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the snapshot in a single pass, with at most 0.1% rank error, and count the resulting labels."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events("user_id", "ts")
    snapshot = snapshots.estimate_snapshot(events, SNAPSHOT_QUANTILE)
    return snapshots.compute_snapshot_outcomes(
        events, {round(100 * SNAPSHOT_QUANTILE): snapshot}
    ).selectExpr(
        "history_events + outcome_events AS n_events",
        "snapshot_ts",
        "history_events",
        "users",
        "churners",
    )


def daily_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing 7-day and 30-day activity counts as of each active day."""
    data = open_data_folder(spark, data_dir)
    return history.compute_daily_trailing_counts(
        data.stored_events("user_id", "ts", "page")
    )


def custom_user_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[Measure] = DEFAULT_MEASURES,
    columns: Sequence[str] = ("status",),
) -> DataFrame:
    """Compute configured counts, shares and flags over each user's history.

    ``columns`` lists the input columns the measures need in addition to ``user_id``, ``ts`` and ``page``.
    """
    data = open_data_folder(spark, data_dir)
    events, snapshot = data.events_and_snapshot("user_id", "ts", "page", *columns)
    return compute_user_measures(events, snapshot, measures)


def weekly_feature_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the labelled feature table as of the end of each week."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events(*FEATURE_INPUT_COLUMNS)
    return backfill_features(events, resolve_output_path(spark, output))


def refresh_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored features from new deliveries without rescanning the full history."""
    data = open_data_folder(spark, data_dir)
    output_dir = resolve_output_path(spark, output)
    event_table = data.event_table_in(output_dir)
    features_path = storage.join(output_dir, "features")
    if not is_table_complete(spark, features_path):
        refresh_features(event_table, features_path)
    merge_deliveries(data.table("inbox_lines"), event_table)
    return refresh_features(event_table, features_path)


def approx_user_distincts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each user's distinct sessions, artists and songs from stored, mergeable sketches."""
    data = open_data_folder(spark, data_dir)
    events = data.events("user_id", "ts", "session_id", "page", "artist", "song")
    user_sketches = write_table(
        sketches.build_user_sketches(events), resolve_output_path(spark, output)
    )
    return sketches.estimate_user_distinct_counts(user_sketches)
