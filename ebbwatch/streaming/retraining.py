"""Continuous drift monitoring and retraining on complete batches of feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.monitoring import DriftMonitor
from ebbwatch.runtime import materialize
from ebbwatch.streaming.base import StreamJob


class ContinuousRetraining(StreamJob):
    """Runs a drift monitor on each batch, so challengers are compared with the latest promoted model.

    The model registry is the only state. It records the live model and the batches already evaluated,
    so replaying a micro-batch is idempotent. A batch is evaluated on the files that arrive together;
    the monitor reports and retains any late-arriving files.
    """

    def __init__(self, spark: SparkSession, folder: str, monitor: DriftMonitor) -> None:
        super().__init__(spark, folder)
        self.monitor = monitor

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, step: int) -> None:
        self.monitor.check(materialize(batch, self.spark))

    def result(self) -> DataFrame:
        return self.monitor.registry.register().filter("batch_id IS NOT NULL")
