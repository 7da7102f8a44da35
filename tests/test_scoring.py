"""Tests for the output of the scoring jobs."""

from __future__ import annotations

import json
import math
from decimal import Decimal

from ebbwatch.jobs.scoring import score_requests, score_batches, score_current_users
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import TABLE_SCHEMAS
from tests.support import (
    event,
    create_features_df,
    create_log_df,
    record,
    rows,
    make_decision_stump,
)

FOREST = make_decision_stump("total_events", 1, low=0.5, high=0.12345, run_id=4)


def test_score_requests_outputs_responses_verdicts_and_percentages(spark, tmp_path):
    # Synthetic request bodies; the last two are intentionally invalid.
    bodies = [
        "{}",
        '{"avg_listen_time": "x", "total_events": "2"}',
        '{"total_events": null}',
        "{",
    ]
    requests = [{"request_id": n, "body": body} for n, body in enumerate(bodies)] * 2
    scores_df = score_requests(
        create_small_dataframe(spark, requests, TABLE_SCHEMAS["score_requests"]),
        FOREST,
        tmp_path,
    )

    assert rows(
        scores_df,
        "request_id",
        "valid",
        "n_defaulted",
        "churn_pred",
        "verdict",
        "churn_pct",
    ) == [
        (0, True, 23, 0, "churned", Decimal("50.00")),
        (1, True, 22, 0, "retained", Decimal("12.35")),
        (2, False, None, None, None, None),
        (3, False, None, None, None, None),
    ]
    lines = [
        line
        for part_file in (tmp_path / "responses").glob("*.json")
        for line in part_file.read_text().split()
    ]
    assert [json.loads(line) for line in sorted(lines)] == [
        {"request_id": 0, "churn_pred": 0, "churn_prob": 0.5},
        {"request_id": 1, "churn_pred": 0, "churn_prob": 0.12345},
    ]


def test_rescoring_a_batch_preserves_other_batches(spark, tmp_path):
    score_batches(
        create_features_df(spark, [record("a", batch_id=1), record("b", batch_id=2)]),
        FOREST,
        tmp_path,
    )
    corrected_df = create_features_df(
        spark, [record("c", batch_id=2, total_events=None)]
    )
    stored_df = score_batches(corrected_df, FOREST, tmp_path)
    assert rows(stored_df, "batch_id", "user_id", "n_defaulted", "run_id") == [
        (1, "a", 0, 4),
        (2, "c", 1, 4),
    ]


def test_nightly_rerun_overwrites_only_its_snapshot(spark, tmp_path):
    nightly_events = [
        [event("a", 10)],
        [event("b", 20)],
        [event("c", 15), event("c", 20)],
    ]
    for events in nightly_events:
        score_current_users(create_log_df(spark, events), FOREST, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path)).select(
        "snapshot_ts", "user_id", "flagged", "run_id"
    )
    assert rows(stored_df) == [(10, "a", True, 4), (20, "c", False, 4)]


def test_user_with_infinite_track_length_is_scored(spark, tmp_path):
    play_events = [
        event("a", 1, page="NextSong", length=math.inf),
        event("b", 1, page="NextSong", length=5.0),
    ]
    forest = make_decision_stump("total_listen_time", 10, low=0.25, high=0.75, run_id=1)
    scores_df = score_current_users(create_log_df(spark, play_events), forest, tmp_path)
    assert rows(scores_df, "user_id", "churn_prob") == [("a", 0.75), ("b", 0.25)]
