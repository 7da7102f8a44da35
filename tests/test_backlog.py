"""Tests for a stream that starts with a backlog of input files."""

from __future__ import annotations

from ebbwatch.plans.streams import stream_user_features
from ebbwatch.sources import catalog
from ebbwatch.streaming.activity import UserFeatureStream
from tests.support import event, create_log_df, rows


def test_user_feature_stream_processes_backlog_in_bounded_batches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(catalog, "BATCH_BYTES_PER_CORE", 1)
    for timestamps in ((1, 2), (2, 3)):
        log_df = create_log_df(
            spark, [event("a", ts, session_id=7) for ts in timestamps]
        )
        log_df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "listen_log.parquet")
        )
    features_df = stream_user_features(spark, str(tmp_path), str(tmp_path / "job"))
    assert rows(features_df, "user_id", "total_events", "total_sessions") == [
        ("a", 3, 1)
    ]
    assert UserFeatureStream(spark, tmp_path / "job").users.steps() == [0, 1]
