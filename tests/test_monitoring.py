"""Tests for drift detection edge cases and for retraining and promotion decisions."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from ebbwatch.config import DriftSettings, ForestSettings
from ebbwatch.jobs.monitoring import DriftMonitor, decide_on_retraining
from ebbwatch.models.registry import ModelRegistry
from ebbwatch.operators.drift import drift_report
from ebbwatch.plans import monitoring, sql, streams
from ebbwatch.runtime import map_concurrently
from ebbwatch.schema import FEATURE_TABLE_SCHEMA, TABLE_SCHEMAS
from ebbwatch.sources.catalog import Catalog
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.tables import is_table_complete, read_table, write_table
from ebbwatch.streaming.retraining import ContinuousRetraining
from tests.support import (
    collect_by_key,
    create_features_df,
    generate_learnable_records,
    record,
    rows,
    run_sql,
    stopping_before,
    make_decision_stump,
    write_parquet,
)

BASELINE = generate_learnable_records(200)


@pytest.fixture
def monitor(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path / "models")
    registry.install(make_decision_stump("is_paid", 0, 0.1, 0.9))
    settings = ForestSettings(n_estimators=10, max_depth=3)
    baseline_df = create_features_df(spark, BASELINE)
    return DriftMonitor(
        baseline_df, registry, str(tmp_path / "report"), forest_settings=settings
    )


def test_uses_asymptotic_p_value_above_ten_thousand_rows(spark):
    baseline_df = spark.range(10_000).selectExpr("id AS x")
    batches_df = spark.range(10_001).selectExpr(
        "explode(if(id = 0, array(2), array(1, 2))) AS batch_id", "id + 199 AS x"
    )
    report = collect_by_key(drift_report(baseline_df, batches_df), "batch_id")

    assert (report[1].method, report[1].ks_d, report[2].method) == (
        "exact",
        0.02,
        "series",
    )
    scaled_statistic = report[2].ks_d * math.sqrt(10_000 * 10_001 / 20_001)
    expected_p_value = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled_statistic) ** 2)
        for k in range(1, 50)
    )
    assert (
        report[2].p_value
        == round(expected_p_value, 6)
        == pytest.approx(report[1].p_value, abs=0.002)
    )


def test_missing_batch_reports_no_data_but_corrupt_batch_raises(spark, tmp_path):
    baseline_df = create_features_df(spark, BASELINE)
    (tmp_path / "two.csv").write_text(
        "userId,total_events,total_sessions\n" + "u,900,900\n" * 20
    )
    write_parquet(
        tmp_path / "three",
        generate_learnable_records(20, shift=900),
        FEATURE_TABLE_SCHEMA,
    )
    locations = {
        n: str(tmp_path / name)
        for n, name in enumerate(["none", "two.csv", "three"], start=1)
    }
    assert rows(decide_on_retraining(baseline_df, locations).drop("drifted_names")) == [
        (1, 0, 0, 0, "no_data"),
        (2, 20, 2, 2, "no_retrain"),
        (3, 20, 23, 3, "retrain"),
    ]
    # Intentionally not a valid Parquet file.
    (tmp_path / "none").write_text("garbage")
    with pytest.raises(Exception, match="(?i)parquet"):
        decide_on_retraining(baseline_df, locations).collect()


def test_missing_batch_is_a_no_op(monitor, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    assert monitor.check_location(1, str(tmp_path / "missing")) is None
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_check_location_retrains_on_drifted_csv_batch(spark, monitor, tmp_path):
    write_csv(
        create_features_df(spark, generate_learnable_records(40, seed=5, shift=900)),
        tmp_path / "new.csv",
    )
    stored_baseline_monitor = replace(
        monitor, baseline=write_table(monitor.baseline, tmp_path / "baseline")
    )
    decision = stored_baseline_monitor.check_location(7, str(tmp_path / "new.csv"))
    assert (decision.batch_id, decision.outcome, decision.combined_rows) == (
        7,
        "promoted",
        240,
    )


def test_decisions_for_stable_unlabelled_and_drifted_batches(spark, monitor):
    batch_records = [
        *(values | {"batch_id": 1} for values in BASELINE),
        *generate_learnable_records(50, seed=2, shift=900, batch_id=2, churn=None),
        *generate_learnable_records(50, seed=3, shift=900, batch_id=3) * 2,
        *generate_learnable_records(
            1, seed=4, shift=900, batch_id=3, paid_ratio=math.inf
        ),
    ]
    decisions = monitor.check(create_features_df(spark, batch_records))

    assert [(d.outcome, d.retrained, d.combined_rows) for d in decisions] == [
        ("no_retrain", False, None),
        ("rejected", False, None),
        ("promoted", True, 300),
    ]
    assert monitor.registry.decisions()[1:] == decisions
    assert (monitor.registry.versions(), monitor.registry.live().run_id) == ([1, 2], 2)
    assert spark.read.parquet(monitor.report_path).count() == 3 * 23
    assert monitor.check(create_features_df(spark, batch_records)) == []
    assert not is_table_complete(spark, monitor.late_path)


def test_late_arriving_records_are_stored_and_logged(spark, monitor, caplog):
    monitor.check(
        create_features_df(spark, [values | {"batch_id": 1} for values in BASELINE])
    )
    for user_id in ("late", "late", "later"):
        assert (
            monitor.check(create_features_df(spark, [record(user_id, batch_id=1)]))
            == []
        )
    assert rows(read_table(spark, monitor.late_path), "batch_id", "user_id") == [
        (1, "late"),
        (1, "later"),
    ]
    assert "batch 1 was decided without" in caplog.text


@pytest.mark.parametrize(
    "holdout, outcome",
    [
        ([record("stays", 0), record("leaves", 1, is_paid=1)], "kept"),
        ([record("stays", 0), record("leaves", 1)], "promoted"),
        ([record("stays", 0)], "kept"),
    ],
    ids=["worse", "tie", "one class"],
)
def test_challenger_is_promoted_only_if_holdout_auc_is_no_worse(
    spark, monitor, holdout, outcome
):
    holdout_monitor = replace(
        monitor,
        holdout=create_features_df(spark, holdout),
        drift_settings=DriftSettings(0.01, 1),
    )
    [decision] = holdout_monitor.check(
        create_features_df(
            spark, generate_learnable_records(30, batch_id=1, total_songs=5)
        )
    )
    assert (decision.drifted_features, decision.outcome) == (1, outcome)
    assert monitor.registry.live().run_id == (2 if outcome == "promoted" else 1)


def test_stream_resumes_with_correct_model_and_processes_each_batch_once(
    spark, monitor, tmp_path
):
    def write_batch(batch_id: int) -> None:
        batch = generate_learnable_records(
            60, seed=batch_id, shift=900, batch_id=batch_id
        )
        path = tmp_path / "fresh_features.parquet" / f"{batch_id}.parquet"
        write_parquet(path, batch, TABLE_SCHEMAS["fresh_features"])

    def run_stream():
        job = ContinuousRetraining(spark, tmp_path / "stream", monitor)
        return job.catch_up(Catalog(spark, tmp_path).stream("fresh_features"))

    write_batch(1)
    with stopping_before("decisions/step=1"):
        run_stream()
    assert monitor.registry.live().run_id == 1
    run_stream()
    write_batch(2)
    decisions = collect_by_key(run_stream(), "batch_id")
    assert (decisions[1].outcome, decisions[1].live_batch_id, decisions[1].old_auc) == (
        "promoted",
        0,
        0.5,
    )
    assert decisions[2].live_batch_id == 1 and decisions[2].old_auc > 0.5


def test_batch_and_streaming_monitoring_match_sql_reports(spark, sample_dir):
    plans = [monitoring.monitor_and_retrain, streams.stream_retraining]
    results = map_concurrently(spark, lambda plan: plan(spark, sample_dir), plans)
    batch_decisions, stream_decisions = (
        collect_by_key(result, "batch_id") for result in results
    )
    sql_decisions = (
        run_sql(sample_dir, sql.statement("retrain_decision"))
        .to_pandas()
        .set_index("batch_id")
    )
    aucs = run_sql(sample_dir, sql.statement("compare_stored_models")).to_pandas()
    live_metrics = aucs[aucs.run_id == aucs.run_id.max()].set_index("batch_id")
    assert set(batch_decisions) == set(stream_decisions) == set(live_metrics.index)
    assert any(row.retrained for row in batch_decisions.values())

    last_promoted_batch_id = 0
    for batch_id in sorted(batch_decisions):
        batch_row = batch_decisions[batch_id]
        stream_row = stream_decisions[batch_id]
        assert (
            batch_row.drifted_features
            == stream_row.drifted_features
            == sql_decisions.drifted_features[batch_id]
        )
        assert (stream_row.retrained, stream_row.live_batch_id) == (
            batch_row.retrained,
            last_promoted_batch_id,
        )
        if batch_row.retrained:
            assert batch_row.combined_rows == live_metrics.n_rows[batch_id]
            assert batch_row.old_auc == pytest.approx(live_metrics.roc_auc[batch_id])
            assert batch_row.new_auc >= batch_row.old_auc - 0.03
            assert (stream_row.old_auc == batch_row.old_auc) == (
                last_promoted_batch_id == 0
            )
            for row in (batch_row, stream_row):
                assert row.outcome == (
                    "promoted" if row.new_auc >= row.old_auc else "kept"
                )
        else:
            expected_outcome = (
                "rejected" if batch_row.drifted_features >= 3 else "no_retrain"
            )
            assert batch_row.outcome == stream_row.outcome == expected_outcome
        last_promoted_batch_id = (
            batch_id if stream_row.outcome == "promoted" else last_promoted_batch_id
        )
