"""Model registry (versioned models and a promotion decision log) and the training run log."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.config import ForestSettings
from ebbwatch.models.forest import Forest
from ebbwatch.runtime import run_concurrently, create_small_dataframe
from ebbwatch.schema import METRICS, RUN_PARAMETER_TYPES, to_ddl
from ebbwatch.sources import storage
from ebbwatch.sources.incremental import StepTable

_DECISION_SCHEMA = (
    "outcome string, live_version bigint, batch_id bigint, drifted_features int, "
    "retrained boolean, combined_rows bigint, live_batch_id bigint, old_auc double, new_auc double, "
    "batch_digest bigint"
)

SUMMARY_TYPES = {"scored_folds": "int"} | {
    f"{metric}{suffix}": "double" for metric in METRICS for suffix in ("", "_std")
}
RUN_COLUMNS = ("run_id", *RUN_PARAMETER_TYPES, *SUMMARY_TYPES)
_RUN_SCHEMA = (
    f"run_id bigint, {to_ddl(RUN_PARAMETER_TYPES)}, {to_ddl(SUMMARY_TYPES)}, "
    "settings string, model_path string"
)


@dataclass(frozen=True)
class Decision:
    """A decision log entry: the outcome, its supporting metrics and the resulting live version.

    ``live_batch_id`` is the batch that produced the champion model, or 0 if no batch produced it.
    ``batch_digest`` is a fingerprint of the records the decision was based on.
    """

    outcome: str
    live_version: int
    batch_id: int | None = None
    drifted_features: int | None = None
    retrained: bool = False
    combined_rows: int | None = None
    live_batch_id: int | None = None
    old_auc: float | None = None
    new_auc: float | None = None
    batch_digest: int | None = None


class ModelRegistry:
    """Immutable, numbered model versions and a log of promotion decisions.

    A version goes live only when a decision referencing it is recorded, after it is fully written.
    The log therefore points to a complete model even if a job fails partway through.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._inputs = StepTable(spark, storage.join(path, "model_inputs"))
        self._nodes = StepTable(spark, storage.join(path, "forest_nodes"))
        self._register = StepTable(spark, storage.join(path, "decisions"))

    def versions(self) -> list[int]:
        """Return the numbers of all fully written versions."""
        return self._nodes.steps()

    def location(self, version: int) -> str:
        """Return the path to a version's tree nodes."""
        return self._nodes.folder(version)

    def save(self, forest: Forest) -> Forest:
        """Save a new version without promoting it, and return the forest with its version number.

        An imported forest keeps its version number if it is higher than all existing versions.
        """
        version = max(self._nodes.next_step(), forest.run_id or 1)
        inputs_df, nodes_df = forest.to_tables(self.spark, version)
        self._inputs.write(version, inputs_df.coalesce(1))
        self._nodes.write(version, nodes_df.coalesce(1))
        return replace(forest, run_id=version)

    def make_live(self, version: int) -> None:
        """Promote a saved version without comparing it to the live model, e.g. for a rollback."""
        if version not in self.versions():
            raise LookupError(f"there is no model version {version}")
        self.record([Decision("installed", version)])

    def install(self, forest: Forest) -> Forest:
        """Save a new version and promote it to live."""
        saved = self.save(forest)
        self.make_live(saved.run_id)
        return saved

    def load(self, version: int) -> Forest:
        """Load the given model version."""
        inputs_df, nodes_df = run_concurrently(
            self.spark,
            lambda: self._inputs.read([version]),
            lambda: self._nodes.read([version]),
        )
        return Forest.load(inputs_df, nodes_df, version)

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the model input and tree node tables for all versions."""
        versions = self.versions()
        return self._inputs.read(versions), self._nodes.read(versions)

    def has_live_model(self) -> bool:
        """Return whether any version has been promoted to live."""
        return bool(self._register.steps())

    def stamp(self) -> int:
        """Return a token that changes whenever the live version may have changed."""
        return self._register.next_step()

    def live(self) -> Forest:
        """Load the live model according to the latest decision."""
        decisions = self.decisions()
        if not decisions:
            raise LookupError(f"no model is live in {self._register.path}")
        return self.load(decisions[-1].live_version)

    def record(self, decisions: Sequence[Decision]) -> None:
        """Atomically append decisions to the log."""
        rows = [asdict(decision) | {"entry": i} for i, decision in enumerate(decisions)]
        self._register.append(
            create_small_dataframe(
                self.spark, rows, f"entry int, {_DECISION_SCHEMA}"
            ).coalesce(1)
        )

    def decisions(self) -> list[Decision]:
        """Return all decisions in chronological order."""
        if not self.has_live_model():
            return []
        rows = sorted(
            self._register.scan().collect(), key=lambda row: (row.step, row.entry)
        )
        return [Decision(*row[1:-1]) for row in rows]

    def register(self) -> DataFrame:
        """Return the decision log as a DataFrame."""
        return self._register.read().drop("entry")


class Run(NamedTuple):
    """A training run's settings, cross-validation summary and model path."""

    settings: ForestSettings
    summary: Mapping[str, Any]
    model_path: str | None = None


class RunLog:
    """Append-only experiment log with one row per training run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = StepTable(spark, path)

    def read(self) -> DataFrame:
        """Return all logged runs."""
        steps = self._table.steps()
        return (
            self._table.read(steps)
            if steps
            else create_small_dataframe(self.spark, [], _RUN_SCHEMA)
        )

    def unrecorded(self, runs_df: DataFrame) -> DataFrame:
        """Return the runs whose ``run_id`` is not in the log yet."""
        return runs_df.join(self.read(), "run_id", "left_anti")

    def append(self, runs_df: DataFrame) -> None:
        """Append runs that already have a ``run_id``, skipping any that are already logged."""
        new_runs_df = self.unrecorded(runs_df).selectExpr(
            *RUN_COLUMNS, "string(NULL) AS settings", "string(NULL) AS model_path"
        )
        self._table.append(new_runs_df)

    def record(self, runs: Sequence[Run]) -> None:
        """Assign sequential run IDs to new runs and append them to the log."""
        last_id = self.read().selectExpr("coalesce(max(run_id), 0)").first()[0]
        rows = [
            {
                **run.summary,
                **{name: getattr(run.settings, name) for name in RUN_PARAMETER_TYPES},
                "run_id": run_id,
                "settings": json.dumps(asdict(run.settings)),
                "model_path": run.model_path,
            }
            for run_id, run in enumerate(runs, start=last_id + 1)
        ]
        self._table.append(
            create_small_dataframe(self.spark, rows, _RUN_SCHEMA).coalesce(1)
        )
