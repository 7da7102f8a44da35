"""Tests that streaming jobs match batch results regardless of input order, batching, crashes and restarts."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbwatch.functions.time import DAY_MS, MINUTE_MS
from ebbwatch.jobs.scoring import score_record_files
from ebbwatch.plans import get_all_plans, sql
from ebbwatch.runtime import materialize
from ebbwatch.schema import TABLE_SCHEMAS
from ebbwatch.sources import storage
from ebbwatch.sources.catalog import Catalog
from ebbwatch.sources.record_files import read_records_stream, read_records
from ebbwatch.streaming import spans
from ebbwatch.streaming.base import StreamJob
from ebbwatch.streaming.deliveries import DeliveryCleaner, read_line_stream
from ebbwatch.streaming.serving import RecordScorer, RequestScorer
from ebbwatch.streaming.spans import ListeningSessionStream, SilenceAlertStream
from tests.support import (
    LOG_SCHEMA,
    SimulatedCrash,
    assert_same_table,
    event,
    expect_crash,
    interrupting,
    rows,
    make_decision_stump,
    write_parquet,
)

# Maps each streaming plan to its input table and the last table it writes.
STREAMS = {
    "stream_clean_deliveries": ("inbox_lines", "events"),
    "stream_user_features": ("listen_log", "users"),
    "stream_hourly_activity": ("listen_log", "hours"),
    "stream_silence_alerts": ("listen_log", "alerts"),
    "stream_listening_sessions": ("listen_log", "sessions"),
    "score_request_stream": ("score_requests", "responses"),
    "stream_score_monitor": ("score_requests", "hours"),
    "stream_request_drift": ("score_requests", "days"),
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with few state store partitions, since these streams restart many times."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", "2")
    return stream_session


def run_in_pieces(session, name: str, source: Path, folder: Path):
    """Run a stream on shuffled input split into four files, restarting after each and expecting one crash."""
    landing_dir = folder / "data" / f"{STREAMS[name][0]}.parquet"
    landing_dir.mkdir(parents=True)
    for table_path in source.iterdir():
        if table_path.name != landing_dir.name:
            (landing_dir.parent / table_path.name).symlink_to(table_path)
    input_table = pq.read_table(source / landing_dir.name)
    batch_indices = np.array_split(
        np.random.default_rng(1).permutation(len(input_table)), 4
    )

    def write_batch_and_run(batch_id: int):
        pq.write_table(
            input_table.take(batch_indices[batch_id]),
            landing_dir / f"{batch_id}.parquet",
        )
        return get_all_plans()[name](
            session, str(landing_dir.parent), output=str(folder / "out")
        )

    write_batch_and_run(0)
    write_batch_and_run(1)
    with expect_crash():
        write_batch_and_run(2)
    return write_batch_and_run(3).toArrow()


@pytest.fixture(scope="module")
def piecewise(session, awkward_dir, tmp_path_factory):
    """Return a ``run_in_pieces`` future for each stream, injecting the crash in a step that runs compaction."""
    crash_points = [f"{last_table}/step=2" for _, last_table in STREAMS.values()]
    with mock.patch.object(StreamJob, "fan_in", 2), interrupting(
        *crash_points
    ), ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(
                run_in_pieces,
                session,
                name,
                Path(awkward_dir),
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMS
        }


class FileStreamFeeder:
    """Writes one file per call to a table's directory and runs a job on all available input."""

    def __init__(self, session, folder: Path, table_name: str, schema: str) -> None:
        self.catalog = Catalog(session, str(folder))
        self.table = table_name
        self.schema = schema
        self.delivered = 0

    def __call__(self, job: StreamJob, *records: dict):
        self.delivered += 1
        write_parquet(
            Path(self.catalog.path(self.table)) / f"{self.delivered}.parquet",
            records,
            self.schema,
        )
        return job.catch_up(self.catalog.stream(self.table))


def test_inactivity_alert_is_raised_closed_and_retracted(session, tmp_path):
    job = SilenceAlertStream(session, tmp_path / "out")
    feed = FileStreamFeeder(session, tmp_path, "listen_log", LOG_SCHEMA)
    week_ms = 7 * DAY_MS
    assert rows(feed(job, event("quiet", 0), event("busy", week_ms))) == []
    assert rows(feed(job, event("busy", week_ms + 1))) == [("quiet", 0, week_ms, None)]
    assert rows(feed(job, event("quiet", week_ms + 2))) == [
        ("quiet", 0, week_ms, week_ms + 2)
    ]
    assert rows(feed(job, event("quiet", 2))) == []


def test_late_event_merges_two_sessions(session, tmp_path):
    job = ListeningSessionStream(session, tmp_path / "out")
    feed = FileStreamFeeder(session, tmp_path, "listen_log", LOG_SCHEMA)
    gap_ms = 30 * MINUTE_MS
    assert feed(job, event("a", 0), event("a", 2 * gap_ms)).count() == 2
    merged_df = feed(
        job, event("a", gap_ms, page="NextSong", length=9.0), event("a", 0)
    )
    assert rows(merged_df) == [("a", 0, 2 * gap_ms, 3, 1, 9.0)]
    assert any(
        (tmp_path / "out" / "checkpoint").rglob("*.changelog")
    ), "the state is not in RocksDB"
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


@pytest.mark.parametrize("stream", [ListeningSessionStream, SilenceAlertStream])
def test_micro_batch_avoids_full_history_scan(spark, tmp_path, monkeypatch, stream):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(StreamJob, "fan_in", 3)
    job, rows_scanned = stream(session, tmp_path), []

    def make_events(ids: range):
        return session.range(ids.start, ids.stop).selectExpr(
            "string(id) AS user_id",
            f"id * {MINUTE_MS} AS ts",
            "'Home' AS page",
            "0D AS length",
        )

    def count_and_materialize(df, *args):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        leaves = execution.executedPlan().collectLeaves()
        rows_scanned[-1] += sum(
            leaves.apply(i).longMetric("numOutputRows").value()
            for i in range(leaves.size())
        )
        return materialize(df, *args)

    history_size = 400_000
    job.store(make_events(range(history_size)), 0)
    monkeypatch.setattr(spans, "materialize", count_and_materialize)
    monkeypatch.delattr(storage, "subfolders_holding")
    for step in range(1, 7):
        rows_scanned.append(0)
        late_df = make_events(range(step, step + 1))
        job.store(
            make_events(
                range(history_size + 10 * step, history_size + 10 * step + 10)
            ).union(late_df),
            step,
        )
    assert 0 < max(rows_scanned) < history_size / 3
    assert len({Path(file).parent for file in job.result().inputFiles()}) == 3


def test_record_scoring_matches_between_batch_and_streaming(session, tmp_path):
    landing_dir = tmp_path / "landing"
    forest = make_decision_stump("is_paid", 0, 0.25, 0.5, run_id=1)
    landing_dir.mkdir()
    # Synthetic records; the truncated line is intentional.
    (landing_dir / "1.jsonl").write_text(
        '{"is_paid": 1}\r\n{"is_paid": \n \n\n{"is_paid": 1}\n'
    )
    job = RecordScorer(session, tmp_path / "stream", forest)
    job.catch_up(read_records_stream(session, landing_dir))
    (landing_dir / "2.jsonl").write_text(' {"other": 1}')
    with interrupting("scores/step=1"), expect_crash():
        job.catch_up(read_records_stream(session, landing_dir))
    stream_scores = job.catch_up(read_records_stream(session, landing_dir))

    batch_scores = score_record_files(
        read_records(session, landing_dir), forest, tmp_path / "batch"
    )
    assert_same_table(stream_scores, batch_scores)
    assert rows(
        stream_scores, "record", "n_defaulted", "churn_prob", "churn_pred", "verdict"
    ) == [
        (' {"other": 1}', 23, 0.25, 0, "retained"),
        ('{"is_paid": ', None, None, None, None),
        *[('{"is_paid": 1}', 22, 0.5, 0, "churned")] * 2,
    ]
    for mode in ("batch", "stream"):
        responses = session.read.json(str(tmp_path / mode / "responses")).collect()
        assert sorted(Path(row.file_name).name for row in responses) == [
            "1.jsonl",
            "1.jsonl",
            "2.jsonl",
        ]


def test_restart_serves_new_model_and_preserves_earlier_responses(session, tmp_path):
    class CrashAfterWriteScorer(RequestScorer):
        def store(self, batch, step):
            super().store(batch, step)
            raise SimulatedCrash("killed before the checkpoint")

    feed = FileStreamFeeder(
        session, tmp_path, "score_requests", TABLE_SCHEMAS["score_requests"]
    )
    old = make_decision_stump("is_paid", 0, 0.25, 1, run_id=1)
    new = make_decision_stump("is_paid", 0, 0.75, 1, run_id=2)
    first_request, second_request = ({"request_id": n, "body": "{}"} for n in (1, 2))
    with pytest.raises(Exception, match="killed before the checkpoint"):
        feed(CrashAfterWriteScorer(session, tmp_path / "out", old), first_request)
    responses = feed(
        RequestScorer(session, tmp_path / "out", new), first_request, second_request
    )
    assert rows(responses, "request_id", "churn_prob", "run_id") == [
        (1, 0.25, 1),
        (2, 0.75, 2),
    ]


def test_incoming_files_are_cleaned_and_invalid_lines_quarantined(session, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic input files; the truncated lines are intentional.
    (landing_dir / "1.jsonl").write_text(
        json.dumps({"userId": 7, "ts": 1}) + '\n{"user\n{"user\n'
    )
    (landing_dir / "2.jsonl").write_text(
        json.dumps({"userId": " 7", "ts": 1, "level": "free"}) + "\r\n{}\n"
    )
    job = DeliveryCleaner(session, tmp_path / "out")
    events = job.catch_up(read_line_stream(session, landing_dir, files_per_batch=1))

    assert rows(events, "user_id", "ts", "level") == [("7", 1, "free")]
    rejected = rows(job.quarantine.read(), "line", "reason", "copies")
    assert rejected == [('{"user', "unreadable", 2), ("{}", "keyless", 1)]
