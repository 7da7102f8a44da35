"""Plans for monitoring new data and the live model, and for retraining on drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.jobs.monitoring import decide_on_retraining
from ebbwatch.jobs.update_cycle import run_update_cycle
from ebbwatch.models import comparison
from ebbwatch.models.forest import iter_forest_batches
from ebbwatch.models.scoring import with_rounded_scores
from ebbwatch.operators import drift, records, sketches
from ebbwatch.operators.features import (
    FEATURE_INPUT_COLUMNS,
    compute_features_at_snapshots,
)
from ebbwatch.operators.requests import decode_requests, deduplicate_requests
from ebbwatch.operators.snapshots import compute_exact_snapshots
from ebbwatch.plans.inputs import open_data_folder, resolve_output_path
from ebbwatch.runtime import run_concurrently, materialize
from ebbwatch.sources import storage
from ebbwatch.sources.tables import overwrite_partitions, write_table


def drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test against the baseline per batch and feature, and write the report."""
    data = open_data_folder(spark, data_dir)
    report = drift.drift_report(data.baseline(), data.batches())
    return overwrite_partitions(
        report, resolve_output_path(spark, output), by=["batch_id"]
    )


def retrain_decision(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive batches by partition, and decide whether to retrain for each and for the next expected batch."""
    data = open_data_folder(spark, data_dir)
    batches_df = data.batches()
    archive_path = resolve_output_path(spark, output)
    batch_ids, _ = run_concurrently(
        spark,
        lambda: records.get_batch_ids(batches_df),
        lambda: overwrite_partitions(batches_df, archive_path, by=["batch_id"]),
    )
    expected_ids = [*batch_ids, max(batch_ids, default=0) + 1]
    batch_paths = {
        batch_id: storage.join(archive_path, f"batch_id={batch_id}")
        for batch_id in expected_ids
    }
    return decide_on_retraining(data.baseline(), batch_paths)


def monitor_and_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each batch for drift, retrain if at least three features drifted, and promote if no worse."""
    data = open_data_folder(spark, data_dir)
    monitor = data.monitor_in(resolve_output_path(spark, output))
    monitor.check(data.batches(), in_sequence=False)
    decisions = monitor.registry.register().filter("batch_id IS NOT NULL")
    return decisions.select(
        "batch_id",
        "drifted_features",
        "retrained",
        "combined_rows",
        "old_auc",
        "new_auc",
        "outcome",
    )


def deliveries_to_retrained_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the deliveries, label a new batch, retrain and promote on drift, and score every user."""
    data = open_data_folder(spark, data_dir)
    folder = resolve_output_path(spark, output)
    _, monitor = run_concurrently(
        spark, lambda: data.event_table_in(folder), lambda: data.monitor_in(folder)
    )
    scores, batch_row_count, decision = run_update_cycle(
        data.table("inbox_lines"), folder, monitor
    )
    decision_types = {
        "drifted_features": "int",
        "retrained": "boolean",
        "old_auc": "double",
        "new_auc": "double",
        "outcome": "string",
    }
    return scores.select(
        "user_id",
        F.lit(batch_row_count).cast("long").alias("batch_rows"),
        *(
            F.lit(getattr(decision, name, None)).cast(dtype).alias(name)
            for name, dtype in decision_types.items()
        ),
        "churn_prob",
        "churn_pred",
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI, since even trivial shifts are statistically significant in large batches."""
    data = open_data_folder(spark, data_dir)
    return drift.compute_psi(data.baseline(), data.batches())


def approx_drift_distance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compact baseline summary, and estimate each batch's drift against the summary alone."""
    data = open_data_folder(spark, data_dir)
    summary_df = sketches.build_feature_summaries(data.baseline())
    stored_summary_df = write_table(summary_df, resolve_output_path(spark, output))
    return sketches.estimate_drift(stored_summary_df, data.batches())


def snapshot_feature_drift(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, float] = (0.7, 0.8)
) -> DataFrame:
    """Compute features from the logs at two snapshots, and measure the drift between them."""
    data = open_data_folder(spark, data_dir)
    events = data.stored_events(*FEATURE_INPUT_COLUMNS)
    snapshots = compute_exact_snapshots(events, quantiles)
    features_df = materialize(compute_features_at_snapshots(events, snapshots))
    old_df, new_df = (
        features_df.filter(features_df.snapshot_ts == snapshot)
        for snapshot in snapshots
    )
    return drift.compute_table_drift(old_df, new_df)


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew, distinguishing real shifts from omitted features."""
    data = open_data_folder(spark, data_dir)
    requests = decode_requests(deduplicate_requests(data.table("score_requests")))
    return drift.compute_serving_skew(data.baseline(), requests.filter("valid"))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the live model's scores across batches, without needing labels."""
    data = open_data_folder(spark, data_dir)
    combined_df = records.union_batches(data.baseline(), data.batches())
    return drift.compute_score_drift(
        with_rounded_scores(combined_df, data.live_model(), ["batch_id"])
    )


def live_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live model on each labelled batch, by subscription plan and at both thresholds."""
    data = open_data_folder(spark, data_dir)
    return comparison.compute_metrics_by_plan(data.live_model(), data.batches())


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all stored models on the baseline plus each batch, using each model's own scaler."""
    data = open_data_folder(spark, data_dir)
    return comparison.compare_on_batches(
        iter_forest_batches(*data.model_tables()), data.baseline(), data.batches()
    )
