"""Plans that run the streaming jobs until all available files in a data folder are processed.

Given an ``output`` folder, a later call resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.scoring import RESULT_COLUMNS
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.streaming.activity import HourlyActivityStream, UserFeatureStream
from ebbwatch.streaming.deliveries import DeliveryCleaner
from ebbwatch.streaming.retraining import ContinuousRetraining
from ebbwatch.streaming.serving import RequestDriftMonitor, RequestScorer, ScoreMonitor
from ebbwatch.streaming.spans import ListeningSessionStream, SilenceAlertStream


def stream_clean_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean delivered lines as they arrive, deduplicating across files."""
    data = open_data_folder(spark, data_dir)
    job = DeliveryCleaner(spark, resolve_output_path(spark, output))
    return job.catch_up(data.stream("inbox_lines"))


def stream_user_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each user's cumulative features as events arrive."""
    data = open_data_folder(spark, data_dir)
    job = UserFeatureStream(spark, resolve_output_path(spark, output))
    return job.catch_up(data.stream("listen_log", paced=True))


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate traffic, users and errors by hour and page, updating past hours for late events."""
    data = open_data_folder(spark, data_dir)
    job = HourlyActivityStream(spark, resolve_output_path(spark, output))
    return job.catch_up(data.stream("listen_log"))


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a user has been inactive for a week, and close it when they return."""
    data = open_data_folder(spark, data_dir)
    job = SilenceAlertStream(spark, resolve_output_path(spark, output))
    return job.catch_up(data.stream("listen_log"))


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize events on gaps of over 30 minutes, which also covers clients that send no session ID."""
    data = open_data_folder(spark, data_dir)
    job = ListeningSessionStream(spark, resolve_output_path(spark, output))
    return job.catch_up(data.stream("listen_log"))


def score_request_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each request once as it arrives, using the model that is live at stream startup."""
    data = open_data_folder(spark, data_dir)
    job = RequestScorer(spark, resolve_output_path(spark, output), data.live_model())
    responses = job.catch_up(data.stream("score_requests"))
    return responses.select("request_id", *RESULT_COLUMNS, "run_id")


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track hourly scoring metrics: volume, invalid requests, mean risk and results at both thresholds."""
    data = open_data_folder(spark, data_dir)
    job = ScoreMonitor(spark, resolve_output_path(spark, output), data.live_model())
    return job.catch_up(data.stream("score_requests"))


def stream_request_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each day's requests for drift against the baseline, and flag when retraining is needed."""
    data = open_data_folder(spark, data_dir)
    job = RequestDriftMonitor(
        spark, resolve_output_path(spark, output), data.baseline()
    )
    return job.catch_up(data.stream("score_requests"))


def stream_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor batches as they arrive; each challenger must be no worse than the latest promoted model."""
    data = open_data_folder(spark, data_dir)
    folder = resolve_output_path(spark, output)
    job = ContinuousRetraining(spark, folder, data.monitor_in(folder))
    return job.catch_up(data.stream("fresh_features")).select(
        "batch_id",
        "drifted_features",
        "retrained",
        "live_batch_id",
        "old_auc",
        "new_auc",
        "outcome",
    )
