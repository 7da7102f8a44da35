"""Streaming request scoring, with monitoring of the served scores and of input drift."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.config import DriftSettings
from ebbwatch.functions.sql import named_columns
from ebbwatch.functions.time import hour_start_of_timestamp
from ebbwatch.jobs.scoring import (
    with_scoring_results,
    build_record_responses,
    with_model_version,
)
from ebbwatch.models import scoring
from ebbwatch.models.forest import Forest
from ebbwatch.operators import drift
from ebbwatch.operators.records import value_counts
from ebbwatch.operators.requests import decode_requests
from ebbwatch.runtime import run_concurrently, materialize
from ebbwatch.sources.incremental import STEP_COLUMN, StepTable
from ebbwatch.sources.json_lines import write_json_lines
from ebbwatch.sources.tables import write_table
from ebbwatch.streaming.base import StreamJob, deduplicate_stream


class RequestScorer(StreamJob):
    """Writes one response per request, using the model supplied at startup.

    Pass the registry's live model so that a restart picks up the latest promoted version.
    """

    def __init__(self, spark: SparkSession, folder: str, forest: Forest) -> None:
        super().__init__(spark, folder)
        self.forest = forest
        self.responses = StepTable(spark, self._path("responses"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Score before deduplicating, so the state holds three numbers per request instead of its body.
        scored_df = scoring.request_probabilities(
            stream.select("request_id", "body"), self.forest
        )
        return with_model_version(
            scoring.with_response_columns(
                deduplicate_stream(scored_df, ["request_id"])
            ),
            self.forest,
        )

    def store(self, batch: DataFrame, step: int) -> None:
        if self.responses.has(step):
            # On replay, published responses must not change with the model, so only rebuild the state.
            batch.write.format("noop").mode("append").save()
        else:
            self.responses.write(step, batch)
        self.responses.pack(step, self.fan_in)

    def result(self) -> DataFrame:
        return self.responses.read()


class RecordScorer(StreamJob):
    """Stateless job that scores every line of incoming plain JSON Lines files.

    Each micro-batch writes its JSON responses to a numbered folder under ``responses``.
    """

    def __init__(self, spark: SparkSession, folder: str, forest: Forest) -> None:
        super().__init__(spark, folder)
        self.forest = forest
        self.scores = StepTable(spark, self._path("scores"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_scoring_results(stream, self.forest)

    def store(self, batch: DataFrame, step: int) -> None:
        if not self.scores.has(step):
            self.scores.write(step, batch)
        write_json_lines(
            build_record_responses(self.scores.read([step])),
            self._path(f"responses/{STEP_COLUMN}={step}"),
        )
        self.scores.pack(step, self.fan_in)

    def result(self) -> DataFrame:
        return self.scores.read()


class ScoreMonitor(StreamJob):
    """Maintains hourly metrics: request volume, invalid and incomplete requests, and predicted churn risk."""

    def __init__(self, spark: SparkSession, folder: str, forest: Forest) -> None:
        super().__init__(spark, folder)
        self.forest = forest
        self.hours = self._summed_table("hours", "hour_ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests_df = stream.filter("received_at IS NOT NULL").select(
            "request_id",
            "body",
            *named_columns(hour_ts=hour_start_of_timestamp("received_at")),
        )
        return deduplicate_stream(
            scoring.request_probabilities(requests_df, self.forest), ["request_id"]
        )

    def store(self, batch: DataFrame, step: int) -> None:
        hourly_deltas_df = batch.groupBy("hour_ts").agg(
            *named_columns(
                requests="count(*)",
                n_invalid="count_if(NOT valid)",
                n_incomplete="count_if(n_defaulted > 0)",
                n_flagged=f"count_if({scoring.EXCEEDS_EVALUATION_THRESHOLD})",
                n_predicted=f"count_if({scoring.EXCEEDS_SERVING_THRESHOLD})",
                prob_sum="sum(churn_prob)",
            )
        )
        self.hours.upsert(step, hourly_deltas_df)

    def result(self) -> DataFrame:
        mean_prob_expr = "try_divide(prob_sum, requests - n_invalid) AS mean_prob"
        return self.hours.read().selectExpr("*", mean_prob_expr).drop("prob_sum")


class RequestDriftMonitor(StreamJob):
    """Maintains daily drift test results for request feature values against the baseline.

    The baseline CDF is computed once per start. Request value counts are persisted, and each
    micro-batch retests only the dates it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        feature_limit: int = DriftSettings.feature_limit,
    ) -> None:
        super().__init__(spark, folder)
        self.baseline = baseline
        self.feature_limit = feature_limit
        keys = ["request_date", "input_no", "value"]
        self.sent = self._summed_table("sent_values", *keys, order=["request_date"])
        self.days = self._keyed_table("days", "request_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests_df = stream.filter("received_at IS NOT NULL").selectExpr(
            "request_id", "body", "date(received_at) AS request_date"
        )
        valid_df = (
            decode_requests(requests_df).filter("valid").drop("valid", "n_defaulted")
        )
        return deduplicate_stream(valid_df, ["request_id"])

    def store(self, batch: DataFrame, step: int) -> None:
        baseline_cdf_df, batch_counts_df = run_concurrently(
            self.spark,
            lambda: self._ranked_baseline,
            lambda: materialize(value_counts(batch, ["request_date"]), self.spark),
        )
        date_rows, _ = run_concurrently(
            self.spark,
            batch_counts_df.select("request_date").distinct().collect,
            lambda: self.sent.upsert(step, batch_counts_df),
        )
        counts_df = self.sent.read(before=step + 1)
        affected_df = counts_df.filter(
            counts_df.request_date.isin([row.request_date for row in date_rows])
        )
        self.days.upsert(
            step,
            drift.detect_daily_drift(baseline_cdf_df, affected_df, self.feature_limit),
        )

    def result(self) -> DataFrame:
        return self.days.read()

    @cached_property
    def _ranked_baseline(self) -> DataFrame:
        return write_table(
            drift.build_cdf_chunks(value_counts(self.baseline)), self._path("baseline")
        )
