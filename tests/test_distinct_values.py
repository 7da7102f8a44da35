"""Tests for computing distinct values per user. All events are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.operators import features
from tests.support import (
    assert_same_table,
    event,
    create_log_df,
    rows,
    count_shuffled_bytes,
    count_shuffled_rows,
)


def plays(user_id: str | None, count: int) -> list[dict]:
    return [
        event(
            user_id,
            n,
            page="NextSong",
            session_id=n,
            song=f"song {n}",
            artist=f"artist {n // 2}",
        )
        for n in range(count)
    ]


def test_each_event_is_shuffled_once_for_all_distinct_values(spark):
    distinct_df = features.get_distinct_values(
        create_log_df(spark, plays("a", 100)), PageNames()
    )
    assert len(distinct_df.collect()) == 100 + 1 + 50 + 100
    assert count_shuffled_rows(distinct_df) == 100


def test_skewed_user_is_split_across_partitions_with_same_result(spark, monkeypatch):
    log_df = create_log_df(
        spark, plays("busy", 2000) + plays("quiet", 10) + plays(None, 5)
    )
    expected_df = features.get_distinct_values(log_df, PageNames())
    monkeypatch.setattr(features, "BUSY_USER_EVENTS", 10)
    actual_df = features.get_distinct_values(log_df, PageNames())
    assert_same_table(actual_df, expected_df)
    partition_rows = actual_df.selectExpr(
        "user_id", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in partition_rows if row.user_id == "busy"}) > 1


def test_partition_count_scales_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(features, "EVENTS_PER_TASK", 50)
    log_df = create_log_df(spark, [event(str(n), 0) for n in range(1000)])
    partition_rows = (
        features.get_distinct_values(log_df, PageNames())
        .selectExpr("spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in partition_rows}) == 20


def test_page_names_and_unplayed_tracks_are_not_shuffled(spark):
    base_df = create_log_df(spark, [event("a", n) for n in range(1000)])
    padded_df = base_df.withColumns(
        dict.fromkeys(["page", "song", "artist"], F.expr("md5(string(ts))"))
    )
    base_distinct_df, padded_distinct_df = (
        features.get_distinct_values(log_df, PageNames())
        for log_df in (base_df, padded_df)
    )
    assert count_shuffled_bytes(padded_distinct_df) < 1.1 * count_shuffled_bytes(
        base_distinct_df
    )
    assert_same_table(padded_distinct_df, base_distinct_df)


def test_snapshot_features_do_not_shuffle_time_of_day(spark):
    def measure_shuffle_bytes(ts_expr: str) -> int:
        template_df = create_log_df(spark, [event("a", 0)]).drop("ts")
        log_df = (
            spark.range(20_000, numPartitions=1)
            .selectExpr(f"{ts_expr} AS ts")
            .crossJoin(F.broadcast(template_df))
        )
        return count_shuffled_bytes(
            features.compute_features_at_snapshots(log_df, [86_400_000])
        )

    assert measure_shuffle_bytes(
        "pmod(xxhash64(id), 86400000)"
    ) < 1.1 * measure_shuffle_bytes("id % 2")


def test_distinct_counts_include_values_seen_at_or_before_each_snapshot(spark):
    features_df = features.compute_features_at_snapshots(
        create_log_df(spark, plays("a", 10)), [7, 2, 3, 7]
    )
    counts = rows(features_df, "snapshot_ts", *features.DISTINCT_COUNT_FEATURES)
    assert counts == [(2, 3, 1, 2, 3), (3, 4, 1, 2, 4), (7, 8, 1, 4, 8)]
