"""Recurring update job: ingest new log deliveries and refresh user scores."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbwatch.config import SNAPSHOT_QUANTILE, PageNames
from ebbwatch.functions.sql import literal
from ebbwatch.jobs.cleaning import get_event_table
from ebbwatch.jobs.deliveries import merge_deliveries
from ebbwatch.jobs.features import build_labelled_and_current_features
from ebbwatch.jobs.monitoring import DriftMonitor
from ebbwatch.jobs.scoring import with_model_version
from ebbwatch.models.registry import Decision
from ebbwatch.models.scoring import with_risk_scores
from ebbwatch.operators.drift import ROUNDING_DECIMALS
from ebbwatch.runtime import run_concurrently
from ebbwatch.sources import storage
from ebbwatch.sources.tables import write_table


class CycleResult(NamedTuple):
    """The persisted scores, the labelled batch's row count, and its decision (``None`` for an empty batch)."""

    scores: DataFrame
    batch_rows: int
    decision: Decision | None


def run_update_cycle(
    lines: DataFrame,
    output_dir: str,
    monitor: DriftMonitor,
    quantile: float = SNAPSHOT_QUANTILE,
    pages: PageNames = PageNames(),
) -> CycleResult:
    """Merge new log ``lines``, build a labelled batch from all events, retrain on drift, and score every user.

    Writes the batch to ``latest_batch`` and the scores to ``current_scores`` in ``output_dir``. The batch
    ID is the number of events it was built from, which makes the cycle idempotent: with no new events the
    batch already has a decision and training is skipped, and an interrupted cycle can safely be rerun.
    """
    spark = lines.sparkSession
    event_table = get_event_table(spark, output_dir)
    merge_deliveries(lines, event_table)
    events = event_table.read().filter("ts IS NOT NULL")
    batch_id, (labelled_df, current_df) = run_concurrently(
        spark,
        events.count,
        lambda: build_labelled_and_current_features(events, quantile, pages),
    )
    labelled_with_id = labelled_df.selectExpr(f"{literal(batch_id)} AS batch_id", "*")
    batch_df = write_table(labelled_with_id, storage.join(output_dir, "latest_batch"))

    replace(monitor, decimals=ROUNDING_DECIMALS).check(batch_df)
    forest, decisions = run_concurrently(
        spark, monitor.registry.live, monitor.registry.decisions
    )
    scores = with_risk_scores(current_df, forest).select(
        "user_id", "snapshot_ts", "churn_prob", "churn_pred"
    )
    return CycleResult(
        write_table(
            with_model_version(scores, forest),
            storage.join(output_dir, "current_scores"),
        ),
        batch_df.count(),
        next(
            (decision for decision in decisions if decision.batch_id == batch_id), None
        ),
    )
