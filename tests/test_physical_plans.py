"""Tests for physical plans: column pruning, predicate pushdown, shuffles and Python execution."""

from __future__ import annotations

import re

import pytest

from ebbwatch.functions.time import DAY_MS
from ebbwatch.models.scoring import request_probabilities
from ebbwatch.operators import cleaning, drift, evaluation, features, history
from ebbwatch.runtime import materialize
from ebbwatch.sources.catalog import Catalog
from ebbwatch.sources.event_table import EventTable
from ebbwatch.sources.json_lines import LineFormat, parse_lines
from ebbwatch.sources.logs import read_lines
from tests.support import assert_same_table, event, create_log_df, make_decision_stump


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def catalog(spark, awkward_dir):
    return Catalog(spark, awkward_dir)


def find_shuffle_exchanges(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\n(?:.+\n)*?Arguments: (.*)", plan)


def test_deduplication_uses_single_shuffle_without_unused_text_columns(
    plan_of, catalog
):
    [shuffle] = find_shuffle_exchanges(
        plan_of(cleaning.select_clean_events(catalog.logs(), ["user_id", "ts"]))
    )
    assert (
        "_fingerprint" in shuffle
        and "user_agent" not in shuffle
        and "song" not in shuffle
    )


def test_feature_plan_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    plan_of, catalog
):
    plan = plan_of(features.build_labelled_features(catalog.table("listen_log"), 1234))
    assert "LessThanOrEqual(ts,1234)" in plan and "GreaterThan(ts,1234)" in plan
    assert not re.search("user_agent|Python|Window|Cartesian|NestedLoop", plan)


def test_date_filter_prunes_partitions(spark, plan_of, tmp_path):
    table = EventTable(spark, tmp_path)
    table.replace(create_log_df(spark, [event("a", day * DAY_MS) for day in range(3)]))
    plan = plan_of(table.scan().filter("event_date = DATE '1970-01-02'"))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 1970-01-02", plan)


def test_json_is_parsed_once_regardless_of_downstream_filters(plan_of, catalog):
    events_df = cleaning.normalize_events(
        parse_lines(catalog.table("inbox_lines"))
    ).filter("ts > 0")
    scores_df = request_probabilities(
        catalog.table("score_requests"), make_decision_stump("is_paid", 0, 0, 1)
    ).filter("valid")
    for plan in (plan_of(events_df), plan_of(scores_df)):
        assert plan.count("from_json(") == 1 and not find_shuffle_exchanges(plan)


def test_raw_lines_are_parsed_once_without_shuffle_when_auto_broadcast_is_disabled(
    spark, plan_of, tmp_path
):
    (tmp_path / "log.json").write_text("{}")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(
        parse_lines(
            read_lines(session, tmp_path), LineFormat(fields=["a"], keep_others=True)
        )
    )
    assert plan.count("from_json(") == 1 and not find_shuffle_exchanges(plan)


def test_recomputing_selected_weeks_bounds_scan_and_matches_full_computation(
    plan_of, catalog
):
    events_df = materialize(cleaning.clean_events(catalog.logs()))
    weekly_df = materialize(history.compute_weekly_features(events_df))
    snapshots = sorted({row.snapshot_ts for row in weekly_df.collect()})
    assert f"LessThanOrEqual(ts,{snapshots[1]})" in plan_of(
        history.compute_weekly_features_at_snapshots(events_df, snapshots[:2])
    )
    for subset in ([snapshots[1], snapshots[-2], snapshots[-1]], snapshots[-1:]):
        assert_same_table(
            history.compute_weekly_features_at_snapshots(events_df, subset),
            weekly_df[weekly_df.snapshot_ts.isin(subset)],
        )
    with pytest.raises(ValueError, match="no week"):
        history.compute_weekly_features_at_snapshots(events_df, [snapshots[1] + 1])


def test_ranking_windows_are_partitioned_by_slice(plan_of, catalog):
    report_df = drift.drift_report(
        catalog.table("baseline_features"), catalog.table("fresh_features")
    )
    for df in (
        report_df,
        evaluation.compute_roc_curve(catalog.table("holdout_scores"), ["run_id"]),
    ):
        plan = plan_of(df)
        windows = re.findall(r"windowspecdefinition\(([^(]*)", plan)
        value_windows = [
            window for window in windows if re.search(r"value#|churn_prob#", window)
        ]
        assert value_windows and all(
            re.search(r"_slice#\d+,", window) for window in value_windows
        )
        assert not re.search("Join|SinglePartition", plan)
