"""Tests for compression of tables that grow with the log. All events are synthetic."""

from __future__ import annotations

from pathlib import Path

from ebbwatch.sources.event_table import EventTable
from tests.support import assert_same_table


def get_parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_cleaned_and_merged_events_are_smaller_than_default_parquet(spark, tmp_path):
    events_df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS ts", "md5(string(id)) AS song"
    )
    events_df.write.parquet(str(tmp_path / "plain"))
    table = EventTable(spark, tmp_path / "events")
    table.replace(events_df)
    table.add(1, events_df)
    assert_same_table(table.read(), events_df.union(events_df))
    for step in (0, 1):
        assert (
            0
            < get_parquet_size_bytes(tmp_path / "events" / f"step={step}")
            < 0.7 * get_parquet_size_bytes(tmp_path / "plain")
        )
