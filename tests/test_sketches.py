"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from ebbwatch.operators import sketches
from ebbwatch.plans import engagement, evaluation, features, monitoring, sql
from ebbwatch.schema import FEATURES
from tests.support import assert_same_table, collect_by_key, pairwise_auc, rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def timed_events(data_dir: str):
    return run_sql(data_dir, sql.statement("shared/timed_events")).to_pandas()


def test_approx_snapshot_is_within_rank_error_and_has_exact_counts(spark, folder):
    [snapshot], events = features.approx_snapshot(
        spark, folder
    ).collect(), timed_events(folder)
    history = events[events.ts <= snapshot.snapshot_ts]
    assert snapshot.snapshot_ts == history.ts.max()
    assert (events.ts < snapshot.snapshot_ts).mean() <= 0.801 and len(history) / len(
        events
    ) >= 0.799
    assert (snapshot.n_events, snapshot.history_events) == (len(events), len(history))
    assert snapshot.users == history.user_id.nunique()
    assert (
        snapshot.churners
        == (events.groupby("user_id").ts.max() <= snapshot.snapshot_ts).sum()
    )


def test_approx_user_distinct_counts_are_within_tolerance(spark, folder):
    estimates = collect_by_key(features.approx_user_distincts(spark, folder), "user_id")
    events_by_user = timed_events(folder).groupby("user_id")
    assert set(estimates) == set(events_by_user.groups)
    for user_id, events in events_by_user:
        plays = events[events.page == "NextSong"]
        exact = (
            events.session_id.nunique(),
            plays.artist.nunique(),
            plays.song.nunique(),
        )
        assert estimates[user_id].total_events == len(events)
        assert estimates[user_id][2:] == pytest.approx(exact, rel=0.05)


def test_approx_rolling_active_users_are_within_tolerance(spark, folder):
    estimates = collect_by_key(
        engagement.approx_rolling_active_users(spark, folder), "event_date", "level"
    )
    events = timed_events(folder).assign(
        day=lambda df: df.ts // 86_400_000 + date(1970, 1, 1).toordinal()
    )
    daily_counts = events.groupby(["day", "level"]).size()
    assert len(estimates) == len(daily_counts)
    for (day, level), n_events in daily_counts.items():
        history = events[(events.level == level) & (events.day <= day)]
        exact = [
            history[history.day > day - window_days].user_id.nunique()
            for window_days in (1, 7, 30)
        ]
        row = estimates[date.fromordinal(day), level]
        assert row.n_events == n_events and list(row[3:]) == pytest.approx(
            exact, rel=0.05
        )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    events = spark.range(400_000).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS user_id",
        "id * 1000 AS ts",
        "id DIV 4 AS session_id",
        "'NextSong' AS page",
        "'free' AS level",
        "string(id) AS song",
        "string(NULL) AS artist",
    )
    hot_key_events = events.where("user_id = '0'")
    partials = [
        sketches.build_user_sketches(hot_key_events.where(f"ts % 4000 = {offset}"))
        for offset in (0, 2000)
    ]
    merged = sketches.merge_user_sketches(*partials)
    assert len(merged.first().unique_songs) < 17_000
    assert sketches.estimate_user_distinct_counts(merged).first()[1:] == pytest.approx(
        (2e5, 1e5, 0, 2e5), rel=0.03
    )

    daily_sketches = sketches.build_daily_audience_sketches(events)
    two_day_users = sketches.estimate_users_between(
        daily_sketches, date(1970, 1, 2), date(1970, 1, 3)
    )
    assert rows(two_day_users) == [("free", pytest.approx(86_401, rel=0.03))]


def test_approx_drift_distance_is_close_to_exact_ks_statistic(spark, folder):
    estimates = collect_by_key(
        monitoring.approx_drift_distance(spark, folder), "batch_id", "feature"
    )
    baseline = run_sql(folder, "FROM baseline_features").to_pandas()
    batches = run_sql(folder, "FROM fresh_features").to_pandas().groupby("batch_id")
    assert len(estimates) == len(batches) * len(FEATURES)
    for (batch_id, feature), row in estimates.items():
        old, new = np.sort(baseline[feature]), np.sort(
            batches.get_group(batch_id)[feature].astype(float)
        )
        new = new[np.isfinite(new)]
        assert (row.n_old, row.n_new) == (len(old), len(new))
        if len(new):
            ecdfs = [
                sample.searchsorted([*old, *new], "right") / len(sample)
                for sample in (old, new)
            ]
            assert row.ks_d == pytest.approx(
                np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.005
            )
        else:
            assert row.ks_d is None


def test_approx_roc_auc_is_accurate_for_tightly_clustered_scores(spark, folder):
    estimates = evaluation.approx_roc_auc(spark, folder)
    counts_sql = """SELECT run_id, sum(churn)::BIGINT AS churners, sum(1 - churn)::BIGINT AS retained
        FROM holdout_scores WHERE churn_prob IS NOT NULL GROUP BY run_id"""
    assert_same_table(estimates.drop("roc_auc"), run_sql(folder, counts_sql))
    estimates_by_run = collect_by_key(estimates, "run_id")
    for run_id, scores in (
        run_sql(folder, "FROM holdout_scores").to_pandas().dropna().groupby("run_id")
    ):
        exact = (
            pairwise_auc(scores.churn_prob, scores.churn)
            if scores.churn.nunique() == 2
            else None
        )
        assert estimates_by_run[run_id].roc_auc == pytest.approx(exact, abs=0.0012)
