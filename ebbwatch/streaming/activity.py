"""Running aggregates over a stream of raw log rows: per user, and per hour and page.

Exact distinct counts are maintained by deduplicating the counted values along with the events.
The remaining rows of each micro-batch then only need to be counted and added to the stored totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.functions.sql import named_columns
from ebbwatch.functions.time import hour_start
from ebbwatch.operators import cleaning, features
from ebbwatch.operators.features import CUMULATIVE_FEATURES, IS_ERROR, IS_PAID
from ebbwatch.schema import ORIGIN_COLUMNS
from ebbwatch.streaming.base import StreamJob, deduplicate_stream


def clean_timestamped_events(log: DataFrame) -> DataFrame:
    """Normalize a raw log and drop rows without a timestamp. Duplicates are not removed."""
    return cleaning.normalize_events(log.drop(*ORIGIN_COLUMNS)).filter("ts IS NOT NULL")


def select_fingerprinted_events(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project ``clean_timestamped_events`` to ``columns`` and a fingerprint to keep streaming state small."""
    return cleaning.project_with_fingerprint(clean_timestamped_events(log), columns)


class UserFeatureStream(StreamJob):
    """Maintains each user's first and last timestamps and the 19 features that need no snapshot."""

    def __init__(
        self, spark: SparkSession, folder: str, pages: PageNames = PageNames()
    ) -> None:
        super().__init__(spark, folder)
        self.pages = pages
        self.users = self._summed_table("users", "user_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Counting songs only requires a null check; the full title is still part of the fingerprint.
        masked_df = stream.withColumns(
            {"_title": F.col("song"), "song": F.expr("nvl2(song, '', NULL)")}
        )
        events = select_fingerprinted_events(
            masked_df, ["user_id", "ts", "page", "level", "status", "song", "length"]
        )
        # These rows have no timestamp or page, so they do not affect the event counters.
        countable_values = features.extract_countable_values(
            clean_timestamped_events(stream), self.pages
        ).drop("ts")
        return deduplicate_stream(
            events.unionByName(countable_values, allowMissingColumns=True)
        )

    def store(self, batch: DataFrame, step: int) -> None:
        aggregates = (
            features.event_aggregates(self.pages) | features.distinct_count_aggregates()
        )
        self.users.upsert(
            step, features.aggregate_events(batch, ["user_id"], aggregates)
        )

    def result(self) -> DataFrame:
        columns = features.build_feature_columns(CUMULATIVE_FEATURES)
        return self.users.read().select("user_id", "first_ts", "last_ts", *columns)


class HourlyActivityStream(StreamJob):
    """Maintains counts of events, distinct users, paid events and errors per event-time hour and page."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = self._summed_table("hours", "hour_ts", "page")

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = select_fingerprinted_events(stream, ["ts", "page", "level", "status"])
        visits = clean_timestamped_events(stream).select(
            *named_columns(ts=hour_start("ts"), visitor="user_id"), "page"
        )
        return deduplicate_stream(events.unionByName(visits, allowMissingColumns=True))

    def store(self, batch: DataFrame, step: int) -> None:
        changes = batch.groupBy(*named_columns(hour_ts=hour_start("ts")), "page").agg(
            *named_columns(
                n_events="count_if(visitor IS NULL)",
                users="count(visitor)",
                paid_events=f"count_if({IS_PAID})",
                errors=f"count_if(visitor IS NULL AND {IS_ERROR})",
            )
        )
        self.hours.upsert(step, changes)

    def result(self) -> DataFrame:
        return self.hours.read()
