"""Monitoring job: detect drift in new batches, retrain, and promote models that match or beat the champion."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row

from ebbwatch.config import DriftSettings, ForestSettings
from ebbwatch.functions.sql import content_digest, literal, named_columns
from ebbwatch.models.comparison import compute_aucs
from ebbwatch.models.forest import Forest
from ebbwatch.models.registry import Decision, ModelRegistry
from ebbwatch.models.training import TrainingSet, fit_model
from ebbwatch.operators import drift
from ebbwatch.operators.records import union_batches, filter_usable_records
from ebbwatch.runtime import run_concurrently, map_concurrently, materialize
from ebbwatch.schema import BASELINE_BATCH_ID, get_feature_names
from ebbwatch.sources import storage
from ebbwatch.sources.batches import read_batches
from ebbwatch.sources.tables import overwrite_partitions

log = logging.getLogger(__name__)


def decide_on_retraining(
    baseline: DataFrame,
    batch_paths: Mapping[int, str],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return a drift-based retraining decision for each batch expected in ``batch_paths``."""
    batches = read_batches(
        baseline.sparkSession, batch_paths, get_feature_names(baseline.columns)
    )
    report = drift.drift_report(baseline, batches, settings)
    return drift.decide_retraining(report, list(batch_paths), settings)


@dataclass(frozen=True)
class _ChallengerResult:
    """A forest trained on the baseline plus one batch, with its ROC-AUC and the champion's."""

    forest: Forest
    combined_rows: int
    judged_on: DataFrame
    old_auc: float | None
    new_auc: float | None

    @property
    def succeeds(self) -> bool:
        """Whether the challenger's AUC is at least the champion's. False unless both classes are present."""
        return None not in (self.old_auc, self.new_auc) and self.new_auc >= self.old_auc

    def against(self, champion: Forest) -> _ChallengerResult:
        """Return a copy with ``old_auc`` recomputed for a different champion."""
        return replace(self, old_auc=compute_aucs(self.judged_on, champion)[0])


@dataclass(frozen=True)
class DriftMonitor:
    """Monitors new feature batches for drift and retrains the registry's live model when needed.

    By default, champion and challenger are evaluated on the challenger's training data, which favours the
    challenger. Pass labelled ``holdout`` records to evaluate on those instead. If ``decimals`` is set, the
    baseline and batches are rounded for the drift test only.
    """

    baseline: DataFrame
    registry: ModelRegistry
    report_path: str
    drift_settings: DriftSettings = DriftSettings()
    forest_settings: ForestSettings = ForestSettings()
    holdout: DataFrame | None = None
    decimals: int | None = None

    @property
    def late_path(self) -> str:
        """Path for late-arriving records whose batch already has a decision."""
        return storage.join(self.report_path, "_late_records")

    @property
    def features(self) -> tuple[str, ...]:
        """The baseline's feature names, used for drift testing and retraining."""
        return get_feature_names(self.baseline.columns)

    def check_location(
        self, batch_id: int, path: str, multi_line: bool = False
    ) -> Decision | None:
        """Check the batch at ``path`` and return its decision. A missing batch is a no-op."""
        decisions = self.check(
            read_batches(
                self.registry.spark, {batch_id: path}, self.features, multi_line
            )
        )
        return decisions[0] if decisions else None

    def check(self, batches: DataFrame, in_sequence: bool = True) -> list[Decision]:
        """Check all unprocessed batches in ascending ID order and record the decisions.

        With ``in_sequence``, a promoted model becomes the champion for the next batch. Otherwise each
        batch is evaluated independently against the current live model. A batch is processed only once:
        different records that arrive later with the same ID are written to ``late_path`` with a warning.
        """
        history = self.registry.decisions()
        processed = {entry.batch_id: entry.batch_digest for entry in history}
        digest_cols = named_columns(
            digest=content_digest(["user_id", *self.features, "churn"])
        )
        digests = dict(batches.groupBy("batch_id").agg(*digest_cols).collect())
        if late_ids := sorted(
            batch
            for batch in digests
            if processed.get(batch, digests[batch]) != digests[batch]
        ):
            self._keep_late_records(
                batches, {batch: digests[batch] for batch in late_ids}
            )
        if not (new_ids := sorted(digests.keys() - processed.keys())):
            log.info("there is no new batch to check")
            return []

        batches = batches.filter(batches.batch_id.isin(new_ids))
        spark = self.registry.spark
        drift_results, live_model = run_concurrently(
            spark, lambda: self._test(batches), self.registry.live
        )
        challengers = map_concurrently(
            spark, partial(self._challenge, batches, live_model), drift_results
        )
        decisions = self._promote(
            zip(drift_results, challengers), live_model, history, in_sequence
        )
        decisions = [
            replace(decision, batch_digest=digests[decision.batch_id])
            for decision in decisions
        ]
        self.registry.record(decisions)
        log.info("recorded %s", decisions)
        return decisions

    def _keep_late_records(
        self, batches: DataFrame, digests: Mapping[int, int]
    ) -> None:
        """Write late-arriving records, partitioned by batch ID and digest so that replays are idempotent."""
        for batch_id, digest in digests.items():
            late_df = batches.filter(batches.batch_id == batch_id).selectExpr(
                "*", f"{literal(digest)} AS part"
            )
            overwrite_partitions(late_df, self.late_path, by=["batch_id", "part"])
            log.warning(
                "batch %s was decided without the records now in %s",
                batch_id,
                self.late_path,
            )

    def _promote(
        self,
        batch_results: Iterable[tuple[Row, _ChallengerResult | None]],
        live_model: Forest,
        history: list[Decision],
        in_sequence: bool,
    ) -> list[Decision]:
        """Save successful challengers and return the decisions. Promotion takes effect once they are recorded."""
        initial_champion, decisions = live_model, []
        batch_by_version = {
            entry.live_version: entry.batch_id
            for entry in history
            if entry.outcome == "promoted"
        }
        for drift_result, challenger in batch_results:
            champion = live_model if in_sequence else initial_champion
            if challenger and champion is not initial_champion:
                challenger = challenger.against(champion)
            if challenger and challenger.succeeds:
                live_model = self.registry.save(challenger.forest)
                batch_by_version[live_model.run_id] = drift_result.batch_id
            live_batch_id = batch_by_version.get(champion.run_id, BASELINE_BATCH_ID)
            decisions.append(
                _build_decision(
                    drift_result, challenger, live_model.run_id, live_batch_id
                )
            )
        return decisions

    def _test(self, batches: DataFrame) -> list[Row]:
        """Write the drift report and return each batch's retraining decision, sorted by batch ID."""
        input_dfs = [self.baseline, batches]
        if self.decimals is not None:
            input_dfs = [
                drift.rounded(df, self.features, self.decimals) for df in input_dfs
            ]
        report = materialize(drift.drift_report(*input_dfs, self.drift_settings))
        drift_results, _ = run_concurrently(
            self.registry.spark,
            drift.decide_retraining(report, [], self.drift_settings).collect,
            lambda: overwrite_partitions(report, self.report_path, by=["batch_id"]),
        )
        return sorted(drift_results)

    def _challenge(
        self, batches: DataFrame, champion: Forest, drift_result: Row
    ) -> _ChallengerResult | None:
        """Train and evaluate a challenger if the batch requires retraining and has usable records."""
        if drift_result.decision != "retrain":
            return None
        batch_df = batches.filter(f"batch_id = {literal(drift_result.batch_id)}")
        usable_df = filter_usable_records(
            batch_df.selectExpr("batch_id", "user_id", *self.features, "churn")
        )
        if usable_df.isEmpty():
            return None
        training_set = TrainingSet.of(
            union_batches(self.baseline, usable_df), self.features
        )
        forest = fit_model(training_set, self.forest_settings).to_forest(
            self.registry.spark
        )
        eval_df = (
            training_set.records
            if self.holdout is None
            else filter_usable_records(self.holdout)
        )
        return _ChallengerResult(
            forest, training_set.size, eval_df, *compute_aucs(eval_df, champion, forest)
        )


def _build_decision(
    drift_result: Row,
    challenger: _ChallengerResult | None,
    live_version: int,
    live_batch_id: int,
) -> Decision:
    decision = Decision(
        outcome="rejected" if drift_result.decision == "retrain" else "no_retrain",
        live_version=live_version,
        batch_id=drift_result.batch_id,
        drifted_features=drift_result.drifted_features,
        live_batch_id=live_batch_id,
    )
    if challenger is None:
        return decision
    return replace(
        decision,
        outcome="promoted" if challenger.succeeds else "kept",
        retrained=True,
        combined_rows=challenger.combined_rows,
        old_auc=challenger.old_auc,
        new_auc=challenger.new_auc,
    )
