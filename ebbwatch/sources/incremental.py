"""Incremental Parquet tables written in numbered steps, so that merges and micro-batches are idempotent.

Step ``n`` is stored in the folder ``step=n`` and becomes visible once committed. A job computes it
only from the steps before ``n``, so retrying it after a failure produces the same table. Each table
supports a single writer at a time.

Small steps use tiered compaction: ``fan_in`` folders of one tier are merged into one of the next.
Both the number of folders read and the write amplification grow logarithmically with the number of
steps. Source folders are not deleted after compaction.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.sql import quoted
from ebbwatch.sources import storage, tables

STEP_COLUMN = "step"
DELETED_COLUMN = "is_deleted"
COMPACTION_FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]

_METADATA_FILE = "_notes.json"
_COMPACTED_STEP = "_packed_step"


class StepTable:
    """An append-only table consisting of the rows of all committed steps."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.partition_by = list(partition_by)

    def folder(self, step: int) -> str:
        """Return the path of a step's folder."""
        return storage.join(self.path, f"{STEP_COLUMN}={step}")

    def steps(self, before: int | None = None) -> list[int]:
        """Return the committed steps in ascending order, optionally only those below ``before``."""
        segments = self._live_packs()
        committed_steps = [
            *range(max(segments, default=-1) + 1),
            *self._loose_steps(segments),
        ]
        return [step for step in committed_steps if before is None or step < before]

    def has(self, step: int) -> bool:
        """Return whether the step is committed."""
        return tables.is_table_complete(self.spark, self.folder(step))

    def next_step(self) -> int:
        """Return the step number following the last committed step."""
        return max(self.steps(), default=-1) + 1

    def notes(self, step: int) -> dict[str, Any]:
        """Return the metadata stored with a step."""
        return storage.read_json(
            self.spark, storage.join(self.folder(step), _METADATA_FILE), {}
        )

    def write(
        self, step: int, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Write ``df`` as the given step, overwriting any previous attempt."""
        self._save(self._clustered(df), self.folder(step), self.partition_by)
        self._finish(step, df, metadata)

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next step."""
        self.write(self.next_step(), df)

    def replace(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite the table with ``df`` as step 0. Set ``cluster`` to false to skip the shuffle."""
        storage.require_replaceable(self.spark, self.path)
        initial_df = (self._clustered(df) if cluster else df).withColumn(
            STEP_COLUMN, F.lit(0)
        )
        self._save(initial_df, self.path, [STEP_COLUMN, *self.partition_by])
        self._finish(0, df, metadata)

    def pack(self, step: int, fan_in: int = COMPACTION_FAN_IN) -> None:
        """Compact the latest steps into one segment if ``step`` fills a tier. Steps must be contiguous."""
        segment_size = 1
        while (step + 1) % (segment_size * fan_in) == 0:
            segment_size *= fan_in
        if segment_size == 1 or step in (segments := self._live_packs()):
            return
        retained = [
            last_step for last_step in segments if last_step <= step - segment_size
        ]
        df = self._scan_packed(
            segments[len(retained) :], range(max(segments, default=-1) + 1, step + 1)
        )
        self._packs().write(
            step, df.withColumnRenamed(STEP_COLUMN, _COMPACTED_STEP).hint("rebalance")
        )
        storage.write_text(self.spark, self._pack_list(), json.dumps([*retained, step]))

    def scan(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps (default: all committed steps), including the ``step`` column."""
        if steps is None:
            segments = self._live_packs()
            return self._scan_packed(segments, self._loose_steps(segments))
        if not steps:
            raise tables.UnfinishedTableError(f"no finished step in {self.path}")
        schema = tables.read_table_schema(self.spark, self.folder(steps[-1])).add(
            STEP_COLUMN, "long"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self.folder, steps))
        return df.selectExpr(*map(quoted, schema.names)) if self.partition_by else df

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps (default: all committed steps), without the ``step`` column."""
        return self.scan(steps).drop(STEP_COLUMN)

    def _packs(self) -> StepTable:
        """Return the table of compacted segments, each numbered by the last step it contains."""
        return StepTable(
            self.spark, storage.join(self.path, "_packs"), self.partition_by
        )

    def _pack_list(self) -> str:
        return storage.join(self.path, "_packs.json")

    def _live_packs(self) -> list[int]:
        return storage.read_json(self.spark, self._pack_list(), [])

    def _loose_steps(self, segments: Sequence[int]) -> list[int]:
        if segments:
            return list(takewhile(self.has, count(segments[-1] + 1)))
        names = storage.subfolders_holding(self.spark, self.path, tables.SCHEMA_FILE)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{STEP_COLUMN}=")
        )

    def _scan_packed(self, segments: Sequence[int], steps: Sequence[int]) -> DataFrame:
        if not segments:
            return self.scan(steps)
        compacted = (
            self._packs()
            .read(segments)
            .withColumn(STEP_COLUMN, F.col(_COMPACTED_STEP))
            .drop(_COMPACTED_STEP)
        )
        return compacted.unionByName(self.scan(steps)) if steps else compacted

    def _finish(
        self, step: int, df: DataFrame, metadata: Mapping[str, Any] | None
    ) -> None:
        if metadata:
            storage.write_text(
                self.spark,
                storage.join(self.folder(step), _METADATA_FILE),
                json.dumps(metadata),
            )
        tables.mark_finished(self.spark, self.folder(step), df.schema)

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalance to write few files per partition; adaptive query execution splits oversized partitions.
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    @staticmethod
    def _save(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            path, compression=tables.HIGH_COMPRESSION_CODEC
        )


class MergedTable:
    """A merge-on-read table with one row per key, supporting upserts without a full table scan.

    Each step stores its changes, merged with those of any steps it compacts, and records the active
    steps in its metadata. ``merge_fn`` combines the versions of a key. Files are sorted by ``order``,
    so that filters on those columns can use Parquet statistics to skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Transform,
        fan_in: int = COMPACTION_FAN_IN,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.fan_in = fan_in
        self._changes = StepTable(spark, path)
        self._merge = merge_fn
        self._order = order
        self._last_attempt = storage.join(path, "_last_attempt.json")

    def steps(self) -> list[int]:
        """Return all committed steps in ascending order."""
        return self._changes.steps()

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the latest step's metadata, optionally below ``before``. Lists folders only as a fallback."""
        candidate = (
            storage.read_json(self.spark, self._last_attempt, -1)
            if before is None
            else before - 1
        )
        committed_steps = (
            [candidate] if self._changes.has(candidate) else self._changes.steps(before)
        )
        return (
            self._changes.notes(committed_steps[-1])
            if committed_steps
            else {"tiers": []}
        )

    def live_steps(self, before: int | None = None) -> list[int]:
        """Return the active steps of the current snapshot, or of the snapshot preceding ``before``."""
        return [step for step, _ in self.notes(before)["tiers"]]

    def next_step(self) -> int:
        """Return the step number following the last committed step."""
        return max(self.live_steps(), default=-1) + 1

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the unmerged row versions of the active steps, including the ``step`` column."""
        return self._changes.scan(self.live_steps(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding step ``before``."""
        active_steps = self.live_steps(before)
        return (
            self._combine(self._changes.scan(active_steps))
            if len(active_steps) > 1
            else self._changes.read(active_steps)
        )

    def upsert(self, step: int, changes: DataFrame, **metadata: Any) -> None:
        """Write ``changes`` as the given step. They must contain at most one row per key."""
        tiers, tier, steps_to_compact = self.notes(before=step)["tiers"], 0, []
        while (
            len(
                tier_steps := [
                    prior_step for prior_step, level in tiers if level == tier
                ]
            )
            >= self.fan_in - 1
        ):
            tiers, tier, steps_to_compact = (
                tiers[: -len(tier_steps)],
                tier + 1,
                tier_steps + steps_to_compact,
            )
        if steps_to_compact:
            versions = self._changes.scan(steps_to_compact).unionByName(
                changes.withColumn(STEP_COLUMN, F.lit(step))
            )
            changes = (
                self._merge(versions).drop(STEP_COLUMN)
                if tiers
                else self._combine(versions)
            )
        storage.write_text(self.spark, self._last_attempt, json.dumps(step))
        output_df = (
            changes.sortWithinPartitions(*self._order) if self._order else changes
        )
        self._changes.write(
            step, output_df, {**metadata, "tiers": [*tiers, (step, tier)]}
        )

    def _combine(self, versions: DataFrame) -> DataFrame:
        """Merge ``versions`` into final rows, assuming that no older versions exist."""
        return self._merge(versions).drop(STEP_COLUMN)


class KeyedTable(MergedTable):
    """A last-write-wins merged table in which rows with ``is_deleted`` set act as tombstones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fan_in: int = COMPACTION_FAN_IN,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, self._latest, fan_in, order)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop(DELETED_COLUMN)

    def read_some(self, before: int, filter_fn: Transform) -> DataFrame:
        """Like ``read``, but apply ``filter_fn`` to the row versions before the shuffle that merges them.

        If the filter keeps a version of a key, it must keep all later ones. Any filter on the key is safe.
        """
        return self._combine(filter_fn(self.versions(before))).drop(DELETED_COLUMN)

    def upsert(
        self,
        step: int,
        changes: DataFrame,
        replacing: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert ``changes`` and delete the rows of ``replacing`` whose keys are not in ``changes``."""
        versions = changes.withColumn(DELETED_COLUMN, F.lit(False))
        if replacing is not None:
            deleted_df = replacing.join(changes, self.keys, "left_anti")
            versions = versions.unionByName(
                deleted_df.withColumn(DELETED_COLUMN, F.lit(True))
            )
        super().upsert(step, versions, **metadata)

    def _combine(self, versions: DataFrame) -> DataFrame:
        return super()._combine(versions).filter(f"NOT {DELETED_COLUMN}")

    def _latest(self, versions: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {STEP_COLUMN} DESC)"
        return (
            versions.withColumn("_age", F.expr(row_number_expr))
            .filter("_age = 1")
            .drop("_age")
        )
