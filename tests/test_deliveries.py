"""Tests for merging deliveries into the event table and incrementally refreshing features."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from ebbwatch.functions.time import DAY_MS
from ebbwatch.jobs.cleaning import clean_logs, get_event_table
from ebbwatch.jobs.deliveries import DeliveryLog, merge_deliveries
from ebbwatch.jobs.features import refresh_features
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.features import compute_features_at_snapshots
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import FEATURES, JSON_FIELDS, TABLE_SCHEMAS
from ebbwatch.sources.event_table import EventTable
from ebbwatch.sources.logs import read_log
from tests.support import assert_same_table, event, create_log_df, rows, stopping_before

STORED_EVENTS = [
    event("a", 0, page="NextSong", song="A", session_id=1),
    event("b", 5 * DAY_MS),
    event("b", None),
]
LATE_EVENT = event("a", 1, page="NextSong", song="A", artist="X", session_id=1)
FIRST_DELIVERY = [
    STORED_EVENTS[0] | {"user_id": " a", "level": None},
    LATE_EVENT,
    LATE_EVENT,
    event("", 1),
    STORED_EVENTS[2],
]
SECOND_DELIVERY = [
    LATE_EVENT,
    event("new", 40 * DAY_MS),
    event("new", None, page="NextSong", song="B"),
]

EXPECTED_MERGED_ROWS = [
    ("inbox", 11),
    ("inbox", 21),
    ("inbox", 22),
    ("log", 1),
    ("log", 2),
    ("log", 3),
]
EXPECTED_FILE_STATS = [("1.jsonl", 1, 3, 1), ("2.jsonl", 2, 1, 0)]
FILE_COLUMNS = ("file_name", "inserted_rows", "skipped_rows", "quarantined_rows")


def create_delivery_df(spark, delivery_number: int, events: list[dict]):
    lines = [
        {
            "line_id": 10 * delivery_number + n,
            "file_name": f"{delivery_number}.jsonl",
            "delivered_at": datetime(2025, 1, delivery_number),
            "line": json.dumps(
                {JSON_FIELDS[name]: value for name, value in fields.items()}
            ),
        }
        for n, fields in enumerate(events)
    ]
    return create_small_dataframe(spark, lines, TABLE_SCHEMAS["inbox_lines"])


@pytest.fixture
def table(spark, tmp_path):
    event_table = EventTable(spark, tmp_path / "events")
    event_table.replace(clean_events({"log": create_log_df(spark, STORED_EVENTS)}))
    return event_table


def get_data_file_mtimes(table: EventTable) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_multi_delivery_merge_without_broadcast_does_not_rewrite_existing_files(
    spark, table
):
    mtimes_before = get_data_file_mtimes(table)
    deliveries_df = create_delivery_df(spark, 2, SECOND_DELIVERY).union(
        create_delivery_df(spark, 1, FIRST_DELIVERY)
    )
    delivery_log = merge_deliveries(deliveries_df, table, max_broadcast=0)

    assert rows(table.read(), "source", "line_no") == EXPECTED_MERGED_ROWS
    assert rows(delivery_log.merged_files(), *FILE_COLUMNS) == EXPECTED_FILE_STATS
    assert rows(delivery_log.quarantine(), "line_id", "reason") == [(13, "keyless")]
    mtimes_after = get_data_file_mtimes(table)
    assert mtimes_before.items() <= mtimes_after.items()
    merge_deliveries(deliveries_df, table)
    assert get_data_file_mtimes(table) == mtimes_after


def test_interrupted_merge_can_be_retried_with_different_files(spark, table):
    with stopping_before("events/step=1"):
        merge_deliveries(create_delivery_df(spark, 2, SECOND_DELIVERY), table)
    assert table.read().count() == len(STORED_EVENTS)

    merge_deliveries(create_delivery_df(spark, 1, FIRST_DELIVERY), table)
    delivery_log = merge_deliveries(
        create_delivery_df(spark, 2, SECOND_DELIVERY), table
    )
    assert rows(table.read(), "source", "line_no") == EXPECTED_MERGED_ROWS
    assert rows(delivery_log.merged_files(), *FILE_COLUMNS) == EXPECTED_FILE_STATS


def test_merges_remaining_lines_of_partially_merged_delivery(spark, table):
    delivery_df = create_delivery_df(spark, 2, SECOND_DELIVERY)
    for predicate in ("line_id = 20", "line_id > 20", "line_id > 20"):
        delivery_log = merge_deliveries(delivery_df.filter(predicate), table)
    assert rows(delivery_log.merged_files(), *FILE_COLUMNS) == [
        ("2.jsonl", 1, 0, 0),
        ("2.jsonl", 2, 0, 0),
    ]


def test_deliveries_reuse_log_parse_options_and_skip_merged_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    line = {"userId": 1, "ts": 1_740_000_000, "method": "GET", "zone": {"id": 4}}
    (landing_dir / "day 1.json").write_text(json.dumps(line))
    clean_logs(
        {"log": read_log(spark, landing_dir, "json", time_unit="s", fields=["method"])},
        tmp_path,
    )
    table = get_event_table(spark, tmp_path)
    delivery_log = DeliveryLog(table)
    merge_deliveries(delivery_log.new_lines(landing_dir), table)
    assert table.read().count() == 1 and delivery_log.new_lines(landing_dir).isEmpty()

    (landing_dir / "day [2] 100%.json").write_text(
        json.dumps(line | {"zone": {"id": 5}})
    )
    new_lines_df = delivery_log.new_lines(landing_dir)
    assert len([file for file in new_lines_df.inputFiles() if "/landing/" in file]) == 1
    merge_deliveries(new_lines_df, table)
    assert rows(table.read(), "ts", "method") == [(1_740_000_000_000, "GET")] * 2


def test_incremental_refresh_matches_full_rebuild_after_crash_and_redelivery(
    spark, table, tmp_path
):
    features_path = tmp_path / "features"
    refresh_features(table, features_path)
    merge_deliveries(create_delivery_df(spark, 1, FIRST_DELIVERY), table)
    with stopping_before("user_totals"):
        refresh_features(table, features_path)
    merge_deliveries(create_delivery_df(spark, 2, SECOND_DELIVERY), table)
    refresh_features(table, features_path)
    merge_deliveries(
        create_delivery_df(spark, 3, FIRST_DELIVERY + SECOND_DELIVERY), table
    )
    refreshed_df = refresh_features(table, features_path)

    rebuilt_df = compute_features_at_snapshots(table.read(), [40 * DAY_MS])
    assert_same_table(
        refreshed_df.select("snapshot_ts", "user_id", *FEATURES), rebuilt_df
    )
    assert rows(refreshed_df, "user_id", "new_events") == [
        ("a", 1),
        ("b", 0),
        ("new", 1),
    ]
