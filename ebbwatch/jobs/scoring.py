"""Scoring jobs that persist their results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import literal
from ebbwatch.models import scoring
from ebbwatch.models.forest import Forest
from ebbwatch.operators.requests import deduplicate_requests
from ebbwatch.operators.snapshots import get_latest_snapshot
from ebbwatch.sources import storage
from ebbwatch.sources.json_lines import write_json_lines
from ebbwatch.sources.tables import overwrite_partitions, write_table


def with_model_version(scores: DataFrame, forest: Forest) -> DataFrame:
    """Add ``run_id``, the version of the registered model that produced the scores."""
    return scores.selectExpr("*", f"{literal(forest.run_id)} AS run_id")


def score_requests(requests: DataFrame, forest: Forest, output_dir: str) -> DataFrame:
    """Deduplicate and score requests, and return the results.

    Writes every request to ``scores`` in ``output_dir``, with its prediction and probability as a
    percentage. Writes one JSON line per valid request to ``responses``.
    """
    scored_df = scoring.with_response_columns(
        scoring.request_probabilities(deduplicate_requests(requests), forest)
    )
    scores = write_table(
        with_model_version(scored_df, forest), storage.join(output_dir, "scores")
    )
    responses = scores.filter("valid").select("request_id", "churn_pred", "churn_prob")
    write_json_lines(responses, storage.join(output_dir, "responses"))
    return scores


def with_scoring_results(records: DataFrame, forest: Forest) -> DataFrame:
    """Score the ``record`` column of a batch or streaming DataFrame. Valid rows get a JSON ``response``."""
    scored_df = scoring.request_probabilities(
        records.selectExpr("*", "record AS body"), forest
    )
    return with_model_version(scoring.with_response_columns(scored_df), forest)


def score_record_files(
    records: DataFrame, forest: Forest, output_dir: str
) -> DataFrame:
    """Score plain JSON records. They have no IDs, so identical lines are not deduplicated.

    Writes every line to ``scores`` in ``output_dir``. Writes one JSON line per valid record to
    ``responses``, including its file name and raw text.
    """
    scores = write_table(
        with_scoring_results(records, forest), storage.join(output_dir, "scores")
    )
    write_json_lines(
        build_record_responses(scores), storage.join(output_dir, "responses")
    )
    return scores


def build_record_responses(scores: DataFrame) -> DataFrame:
    """Select the response columns for valid records."""
    return scores.filter("valid").select(
        "file_name", "record", "churn_pred", "churn_prob"
    )


def score_batches(batches: DataFrame, forest: Forest, path: str) -> DataFrame:
    """Score the batches, overwrite their partitions in ``path``, and return the full table."""
    scores = with_model_version(scoring.score_batches(batches, forest), forest)
    return overwrite_partitions(scores, path, by=["batch_id"])


def score_current_users(
    events: DataFrame, forest: Forest, path: str, pages: PageNames = PageNames()
) -> DataFrame:
    """Score every user as of the latest event, overwriting only that snapshot's partition in ``path``."""
    snapshot_ts = get_latest_snapshot(events)
    scores = scoring.score_users(events, snapshot_ts, forest, pages).select(
        "user_id", "snapshot_ts", "churn_prob", "churn_pred", "flagged"
    )
    all_scores = overwrite_partitions(
        with_model_version(scores, forest), path, by=["snapshot_ts"]
    )
    return all_scores.filter(f"snapshot_ts = {literal(snapshot_ts)}")
