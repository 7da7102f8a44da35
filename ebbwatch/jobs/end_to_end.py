"""End-to-end workflow from raw logs to a churn score for every user."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.config import SNAPSHOT_QUANTILE, ForestSettings, PageNames
from ebbwatch.jobs import training
from ebbwatch.jobs.cleaning import clean_logs, read_cleaning_report, get_event_table
from ebbwatch.jobs.features import build_labelled_and_current_features
from ebbwatch.jobs.scoring import with_model_version
from ebbwatch.models.scoring import with_risk_scores
from ebbwatch.models.training import fit_forest
from ebbwatch.runtime import run_concurrently, create_small_dataframe
from ebbwatch.sources import storage
from ebbwatch.sources.logs import LogFiles
from ebbwatch.sources.tables import get_completion_time, read_table, write_table

log = logging.getLogger(__name__)

STAGES = ("clean", "features", "train", "score")


@dataclass(frozen=True)
class ChurnWorkflow:
    """Resumable four-stage workflow in one folder. Each stage reads only what earlier stages stored there.

    A progress file records the settings and input state of each completed stage. A stage becomes stale
    when either changes. Before writing, a stage removes itself and all downstream stages from the file,
    so partial or stale output is never treated as complete.

    With ``evaluate``, training also cross-validates and writes metrics, importances and a run record.
    """

    spark: SparkSession
    logs: LogFiles
    folder: str
    quantile: float = SNAPSHOT_QUANTILE
    pages: PageNames = PageNames()
    settings: ForestSettings = ForestSettings()
    evaluate: bool = False

    def finished_stages(self) -> tuple[str, ...]:
        """Return the stages whose output is complete and up to date."""
        progress = self._progress()
        return tuple(
            takewhile(
                lambda stage: stage in progress
                and progress[stage] == self._basis(stage),
                STAGES,
            )
        )

    def run(self) -> DataFrame:
        """Resume from the first incomplete or stale stage and return the scores."""
        self._run_through("score")
        return read_table(self.spark, self._path("scores"))

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it is up to date, and invalidate all downstream stages."""
        if missing := STAGES[len(self.finished_stages()) : STAGES.index(stage)]:
            raise RuntimeError(
                f"stage {stage!r} needs stage {missing[0]!r} to finish first"
            )
        self._run(stage)

    def model_report(self) -> DataFrame:
        """Run pending stages through training and return the counts, metrics and feature importances."""
        if not self.evaluate:
            raise ValueError("only a workflow with evaluate=True has a model report")
        self._run_through("train")
        cleaning_report = read_cleaning_report(self.spark, self.folder)
        user_count, churner_count = (
            self._table("features")
            .selectExpr("count(*)", "count_if(churn = 1)")
            .first()
        )
        counts = {
            "rows_read": cleaning_report.rows_read,
            "keyless_rows": cleaning_report.quarantined,
            "surplus_rows": cleaning_report.repeated,
            "clean_rows": cleaning_report.events,
            "users": user_count,
            "churners": churner_count,
        }
        rows = [
            {"section": "count", "item": item, "n": n} for item, n in counts.items()
        ]
        importances = training.read_importances(self.spark, self._path("importances"))
        return (
            create_small_dataframe(
                self.spark,
                rows,
                "section string, item string, n bigint, value double, std double",
            )
            .union(
                self._table("metrics").selectExpr(
                    "'metric'", "metric", "folds", "mean", "std"
                )
            )
            .union(
                importances.selectExpr(
                    "'importance'", "feature", "NULL", "importance", "NULL"
                )
            )
        )

    def _run_through(self, last_stage: str) -> None:
        for stage in STAGES[len(self.finished_stages()) : STAGES.index(last_stage) + 1]:
            self._run(stage)

    def _run(self, stage: str) -> None:
        handlers = dict(
            zip(STAGES, (self._clean, self._build_features, self._train, self._score))
        )
        progress = self._progress()
        cache_key = self._basis(stage)
        upstream_progress = {
            name: progress[name] for name in STAGES[: STAGES.index(stage)]
        }
        storage.write_text(
            self.spark, self._path("progress"), json.dumps(upstream_progress)
        )
        handlers[stage]()
        storage.write_text(
            self.spark,
            self._path("progress"),
            json.dumps(upstream_progress | {stage: cache_key}),
        )
        log.info("finished stage %r in %s", stage, self.folder)

    def _progress(self) -> dict[str, str]:
        return storage.read_json(self.spark, self._path("progress"), {})

    def _basis(self, stage: str) -> str:
        """Return the stage's cache key, built from its current settings and input state."""
        match stage:
            case "clean":
                return repr((self.logs, self.logs.stamp(self.spark)))
            case "features":
                return repr(
                    (
                        self.quantile,
                        self.pages,
                        get_event_table(self.spark, self.folder).stamp(),
                    )
                )
            case "train":
                return repr(
                    (
                        self.settings,
                        self.evaluate,
                        get_completion_time(self.spark, self._path("features")),
                    )
                )
            case _:
                return repr(
                    training.get_model_registry(self.spark, self.folder).stamp()
                )

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name))

    def _clean(self) -> None:
        clean_logs(self.logs.read(self.spark), self.folder)

    def _build_features(self) -> None:
        events = get_event_table(self.spark, self.folder).read()
        labelled_features, current_features = build_labelled_and_current_features(
            events, self.quantile, self.pages
        )
        run_concurrently(
            self.spark,
            lambda: write_table(labelled_features, self._path("features")),
            lambda: write_table(current_features, self._path("current_features")),
        )

    def _train(self) -> None:
        labelled_features = self._table("features")
        if self.evaluate:
            write_table(
                training.train_model(labelled_features, self.folder, self.settings),
                self._path("metrics"),
            )
        else:
            training.get_model_registry(self.spark, self.folder).install(
                fit_forest(labelled_features, self.settings)
            )

    def _score(self) -> None:
        model = training.get_model_registry(self.spark, self.folder).live()
        scores = with_risk_scores(self._table("current_features"), model).select(
            "user_id",
            "in_training",
            "total_events",
            "days_since_last_activity",
            "churn_prob",
            "churn_pred",
            "snapshot_ts",
        )
        write_table(with_model_version(scores, model), self._path("scores"))
