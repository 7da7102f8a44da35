"""Tests that large logs avoid full shuffles and single-task bottlenecks. All events are synthetic."""

from __future__ import annotations

from unittest import mock

import pytest

from ebbwatch.jobs.cleaning import overwrite_events
from ebbwatch.operators import cleaning, membership
from ebbwatch.runtime import SMALL_SPLITS_CONF
from ebbwatch.sources import event_table
from ebbwatch.sources.catalog import Catalog
from tests.support import assert_same_table, count_shuffled_bytes, count_shuffled_rows

N_EVENTS = 20_000


@pytest.fixture
def logs(spark):
    """Return a one-day log of 100 users in two partitions, with the first ten events duplicated."""
    lines_df = spark.range(N_EVENTS + 10, numPartitions=2)
    log_df = lines_df.selectExpr(
        "id AS line_no", "string(id % 100) AS user_id", f"id % {N_EVENTS} AS ts"
    )
    return {"only": log_df}


@pytest.fixture
def all_logs_are_large(monkeypatch):
    monkeypatch.setattr(cleaning, "EVENTS_PER_TASK", 0)


def test_unique_events_are_not_shuffled(logs, all_logs_are_large):
    events_df = cleaning.clean_events(logs)
    assert sorted(row.line_no for row in events_df.collect()) == list(range(N_EVENTS))
    assert count_shuffled_rows(events_df) < 100


@pytest.mark.parametrize("words", [1, membership.FILTER_WORDS])
def test_large_log_cleaning_is_independent_of_filter_saturation(
    spark, awkward_dir, monkeypatch, words
):
    logs = Catalog(spark, awkward_dir).logs()
    expected_df = cleaning.clean_events(logs)
    monkeypatch.setattr(cleaning, "EVENTS_PER_TASK", 0)
    monkeypatch.setattr(membership, "FILTER_WORDS", words)
    assert_same_table(cleaning.clean_events(logs), expected_df)


def test_write_preserves_input_partitioning(spark, logs, all_logs_are_large, tmp_path):
    table = event_table.EventTable(spark, tmp_path)
    overwrite_events(logs, table)
    file_counts_df = (
        spark.read.parquet(str(tmp_path)).groupBy("_metadata.file_name").count()
    )
    assert sorted(row["count"] for row in file_counts_df.collect()) == [10, 9995, 9995]
    assert all(spark.conf.get(key, None) is None for key in SMALL_SPLITS_CONF)


def test_events_spanning_many_dates_need_clustering(spark):
    assert event_table.needs_clustering(
        spark.range(N_EVENTS).selectExpr("id % 100 * 86400000 AS ts")
    )
    assert event_table.needs_clustering(spark.range(0).selectExpr("id AS ts"))


def test_selected_columns_of_unique_events_are_not_shuffled(logs, all_logs_are_large):
    user_ids_df = cleaning.select_clean_events(logs, ["user_id"])
    assert len(user_ids_df.collect()) == N_EVENTS
    assert count_shuffled_rows(user_ids_df) < 100


@pytest.mark.parametrize(
    "columns", [["user_id", "length"], ["source", "line_no", "page"]]
)
def test_selected_columns_match_between_small_and_large_log_paths(
    spark, awkward_dir, monkeypatch, columns
):
    logs = Catalog(spark, awkward_dir).logs()
    expected_df = cleaning.select_clean_events(logs, columns)
    monkeypatch.setattr(cleaning, "EVENTS_PER_TASK", 0)
    assert_same_table(cleaning.select_clean_events(logs, columns), expected_df)


def test_partition_count_scales_with_number_of_hashes(
    logs, all_logs_are_large, monkeypatch
):
    monkeypatch.setattr(cleaning, "HASHES_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(
        cleaning, "hash_filter", filter_spy := mock.Mock(wraps=membership.hash_filter)
    )
    assert cleaning.select_clean_events(logs, ["user_id"]).count() == N_EVENTS
    duplicate_hashes_df = filter_spy.call_args.args[0]
    assert (
        duplicate_hashes_df.count(),
        duplicate_hashes_df.rdd.getNumPartitions(),
    ) == (10, 21)


def test_duplicate_events_are_not_clustered_twice(spark, all_logs_are_large):
    lines_df = spark.range(400, numPartitions=2)
    log_df = lines_df.selectExpr(
        "id AS line_no", "'a' AS user_id", "id % 200 * 86400000 AS ts"
    )
    overwrite_events({"only": log_df}, mock_table := mock.Mock(spark=spark))
    events_df, _, should_cluster = mock_table.replace.call_args.args
    assert should_cluster and count_shuffled_rows(events_df) == 400
    assert sorted(row.line_no for row in events_df.collect()) == list(range(200))


def test_duplicate_detection_shuffles_fewer_bytes_than_full_hashes(
    logs, all_logs_are_large, monkeypatch
):
    monkeypatch.setattr(
        cleaning, "hash_filter", filter_spy := mock.Mock(wraps=membership.hash_filter)
    )
    assert cleaning.select_clean_events(logs, ["user_id"]).count() == N_EVENTS
    full_hashes_df = (
        logs["only"].selectExpr("xxhash64(line_no) AS hash").repartition(8, "hash")
    )
    assert count_shuffled_bytes(
        filter_spy.call_args.args[0]
    ) < 0.9 * count_shuffled_bytes(full_hashes_df)


def test_hash_collisions_do_not_drop_distinct_events(
    logs, all_logs_are_large, monkeypatch
):
    monkeypatch.setattr(cleaning, "_LIKENESS", "ts % 7")
    assert cleaning.select_clean_events(logs, ["user_id"]).count() == N_EVENTS
    assert cleaning.clean_events(logs).count() == N_EVENTS
