"""Tests for features and labels, using a small log with hand-computed expected values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ebbwatch.config import PageNames
from ebbwatch.jobs.features import backfill_features, build_features
from ebbwatch.operators.features import build_labelled_features
from ebbwatch.operators.measures import Measure, compute_user_measures
from tests.support import (
    assert_same_table,
    collect_by_key,
    event,
    create_log_df,
    to_epoch_ms,
    rows,
)

SNAPSHOT_MS = to_epoch_ms("2024-02-10T12:00")

PLAY_FIELDS = {"page": "NextSong", "song": "A", "artist": "X"}
EVENTS = [
    event(
        "u1", to_epoch_ms("2024-01-01T23:00"), session_id=1, length=100.0, **PLAY_FIELDS
    ),
    event("u2", to_epoch_ms("2024-01-10T23:00"), session_id=2, page="Help", status=404),
    event(
        "u2", to_epoch_ms("2024-01-11T01:00"), session_id=2, page="Logout", status=None
    ),
    event(
        "u1",
        to_epoch_ms("2024-01-11T12:00"),
        session_id=3,
        level="paid",
        length=200.0,
        **PLAY_FIELDS,
    ),
    event(
        "u1",
        to_epoch_ms("2024-02-03T11:59:59"),
        session_id=4,
        page="ThumbsUp",
        level="paid",
        status=307,
    ),
    event(
        "u1",
        to_epoch_ms("2024-02-03T12:00"),
        session_id=4,
        page="NextSong",
        level="paid",
    ),
    event("u3", to_epoch_ms("2024-02-08"), page="AddFriend"),
    event(
        "u1",
        to_epoch_ms("2024-02-09T13:00"),
        session_id=5,
        page="Thumbs Up",
        level="paid",
        song="C",
    ),
    event("u1", SNAPSHOT_MS, session_id=5, page="AddToPlaylist"),
    event("u1", to_epoch_ms("2024-02-11"), session_id=6, page="ThumbsDown", status=404),
    event(
        "u4",
        to_epoch_ms("2024-02-12"),
        session_id=7,
        level="paid",
        length=50.0,
        **PLAY_FIELDS,
    ),
]

# Expected values for u1, u2 and u3. u4 first appears after the snapshot, so it has no row.
EXPECTED_FEATURES = {
    "user_id": ("u1", "u2", "u3"),
    "total_events": (6, 2, 1),
    "total_sessions": (4, 1, 0),
    "active_days": (5, 2, 1),
    "tenure_days": (39, 0, 0),
    "days_since_last_activity": (0, 30, 2),
    "avg_events_per_session": (1.5, 2, 0),
    "total_songs": (2, 0, 0),
    "total_listen_time": (300, 0, 0),
    "avg_song_length": (150, 0, 0),
    "unique_artists": (1, 0, 0),
    "unique_songs": (1, 0, 0),
    "thumbs_up_count": (1, 0, 0),
    "thumbs_down_count": (0, 0, 0),
    "add_to_playlist_count": (1, 0, 0),
    "add_friend_count": (0, 0, 1),
    "logout_count": (0, 1, 0),
    "help_page_views": (0, 1, 0),
    "error_rate": (1 / 6, 1, 0),
    "is_paid": (1, 0, 0),
    "paid_ratio": (2 / 3, 0, 0),
    "events_last_7d": (3, 0, 1),
    "events_last_30d": (5, 0, 1),
    "songs_last_30d": (2, 0, 0),
    "churn": (0, 1, 1),
}


@pytest.fixture(scope="module")
def events(spark):
    return create_log_df(spark, EVENTS)


def test_builds_expected_features_and_report(events, tmp_path):
    features_df, report = build_features(events, tmp_path)
    assert dict(zip(features_df.columns, zip(*rows(features_df)))) == EXPECTED_FEATURES
    assert features_df.columns == list(EXPECTED_FEATURES)
    assert report == (SNAPSHOT_MS, {0: 1, 1: 2})


def test_events_after_snapshot_affect_only_the_label(spark, events):
    extended_df = create_log_df(
        spark, [*EVENTS, event("u2", SNAPSHOT_MS + 1, level="paid", **PLAY_FIELDS)]
    )
    before_df = build_labelled_features(events, SNAPSHOT_MS)
    after_df = build_labelled_features(extended_df, SNAPSHOT_MS)
    assert_same_table(after_df.drop("churn"), before_df.drop("churn"))
    assert rows(after_df, "user_id", "churn") == [("u1", 0), ("u2", 0), ("u3", 1)]


def test_snapshot_time_unit_and_page_names_are_configurable(events, tmp_path):
    epoch_seconds_df = events.withColumn("ts", F.expr("ts DIV 1000"))
    pages = PageNames(thumbs_down="Thumbs Up")
    features_df, _ = build_features(
        epoch_seconds_df,
        tmp_path,
        snapshot_ts=SNAPSHOT_MS - 1,
        time_unit="s",
        pages=pages,
    )
    user = collect_by_key(features_df, "user_id")["u1"]
    assert (user.total_events, user.active_days, user.thumbs_down_count) == (5, 4, 1)


def test_backfilling_one_weekly_snapshot_overwrites_only_its_rows(
    spark, events, tmp_path
):
    target_snapshot_ts = to_epoch_ms("2024-02-05") - 1
    other_snapshots_filter = f"snapshot_ts != {target_snapshot_ts}"
    expected_unchanged = (
        backfill_features(events, tmp_path).filter(other_snapshots_filter).toArrow()
    )

    corrected_df = create_log_df(
        spark, [*EVENTS, event("late", to_epoch_ms("2024-01-02"))]
    )
    features_df = backfill_features(
        corrected_df, tmp_path, only_snapshots=[target_snapshot_ts]
    )
    assert_same_table(features_df.filter(other_snapshots_filter), expected_unchanged)
    assert_same_table(
        features_df.filter(f"NOT {other_snapshots_filter}").drop("snapshot_ts"),
        build_labelled_features(corrected_df, target_snapshot_ts),
    )


def test_measures_are_configurable(events):
    measures = [
        Measure("likes", "count", "folded_page = 'thumbsup'"),
        Measure("titled", "share", "song = 'A'"),
        Measure("redirected", "any", "status = 307"),
    ]
    assert rows(compute_user_measures(events, SNAPSHOT_MS, measures)) == [
        ("u1", 2, 1 / 3, True),
        ("u2", 0, 0, False),
        ("u3", 0, 0, False),
    ]
    with pytest.raises(ValueError, match="kind"):
        Measure("likes", "median", "true")
