"""Tests for the cleaning job and the raw log readers."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbwatch.jobs.cleaning import CleaningReport, clean_logs
from ebbwatch.operators import cleaning, profiling
from ebbwatch.plans import sql
from ebbwatch.plans.features import build_user_features
from ebbwatch.plans.streams import stream_hourly_activity
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.sources.catalog import Catalog
from ebbwatch.sources.json_lines import LineFormat, parse_lines
from ebbwatch.sources.logs import read_lines, read_log
from ebbwatch.sources.tables import read_table
from tests.support import assert_same_table, event, create_log_df, rows, run_sql

# Synthetic log line, intentionally malformed.
TRUNCATED_JSON = '{"userId": "7", "ts": 40'


def write_lines(path, *lines) -> str:
    path.write_text(
        "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
    )
    return str(path)


def test_json_logs_are_cleaned_quarantined_and_reported(spark, tmp_path):
    sample_path = write_lines(
        tmp_path / "sample.json",
        {"userId": "7", "ts": 1000, "page": "Home", "level": "paid"},
        {"userId": "", "ts": 2000, "page": "Home"},
        {"userId": " 8\t", "ts": 3000},
    )
    full_path = write_lines(
        tmp_path / "full.jsonl",
        {"userId": 7, "ts": "1970-01-01T00:00:01Z", "page": "Home", "level": "paid"},
        {"userId": "8", "ts": 3000, "page": "unknown", "level": "free"},
        {"userId": "", "ts": 2000, "page": "Home"},
        "",
        TRUNCATED_JSON,
        {"userId": "7", "ts": 500, "page": "Help", "level": "free"},
    )
    logs = {"sample": read_log(spark, sample_path), "full": read_log(spark, full_path)}
    events_df, report = clean_logs(logs, tmp_path / "out")

    assert report == CleaningReport(
        rows_read=8, quarantined=3, repeated=2, events=3, users=2
    )
    assert rows(events_df, "source", "line_no", "user_id", "page", "level") == [
        ("full", 6, "7", "Help", "free"),
        ("sample", 1, "7", "Home", "paid"),
        ("sample", 3, "8", "unknown", "free"),
    ]
    quarantine_df = read_table(spark, tmp_path / "out" / "quarantine")
    assert rows(quarantine_df, "source", "line_no", "level", "reason") == [
        ("full", 3, None, "empty"),
        ("full", 5, None, "null"),
        ("sample", 2, None, "empty"),
    ]
    assert quarantine_df.filter("line_no = 5").first().unreadable_line == TRUNCATED_JSON
    assert rows(profiling.users_by_level(events_df, list(logs)), "item", "n") == [
        ("free", 1),
        ("paid", 1),
    ]


def test_extra_fields_are_preserved_and_used_for_deduplication(spark, tmp_path):
    lines = [
        {"userId": "1", "geo.city": city, "tags": [1]}
        for city in ("Aville", "Btown", "Aville")
    ]
    logs = {
        "only": read_log(
            spark,
            write_lines(tmp_path / "log.json", *lines),
            fields=["geo.city", "tags"],
        )
    }
    events_df, _ = clean_logs(logs, tmp_path / "out")
    assert rows(events_df, "`geo.city`", "tags") == [
        ("Aville", "[1]"),
        ("Btown", "[1]"),
    ]
    assert cleaning.select_clean_events(logs, ["user_id"]).count() == 2


def test_nested_unknown_fields_are_preserved_as_json_strings(spark, tmp_path):
    log_df = read_log(
        spark,
        write_lines(tmp_path / "log.json", {"userId": "1", "device": {"os": "six"}}),
    )
    assert json.loads(json.loads(log_df.first().other_fields)["device"]) == {
        "os": "six"
    }


def test_many_undeclared_fields_are_preserved_and_used_for_deduplication(
    spark, tmp_path
):
    extra_fields = {f"key {n}": str(n) for n in range(5000)}
    duplicate_lines = [
        {"userId": 1, "a": "x", "b": 2},
        '{"b": 9, "c": null, "b": 2, "a": "\\u0078", "userId": "1"}',
    ]
    lines = [
        {"userId": 1} | extra_fields,
        {"userId": 1},
        *duplicate_lines,
        {"userId": 1, "a": "y", "b": 2},
    ]
    events_df = cleaning.clean_events(
        {"only": read_log(spark, write_lines(tmp_path / "log.json", *lines))}
    )
    other_fields = [
        json.loads(text or "{}")
        for _, text in rows(events_df, "line_no", "other_fields")
    ]
    assert other_fields == [
        extra_fields,
        {},
        {"a": "x", "b": "2"},
        {"a": "y", "b": "2"},
    ]


def test_schema_evolution_across_log_files_loses_no_data(spark, awkward_dir, tmp_path):
    full_log = pq.read_table(f"{awkward_dir}/listen_log.parquet")
    log_dir = tmp_path / "listen_log.parquet"
    (tmp_path / "listen_sample.parquet").symlink_to(
        f"{awkward_dir}/listen_sample.parquet"
    )
    log_dir.mkdir()
    without_auth = full_log.filter(full_log["last_auth"].is_null())
    with_auth = full_log.filter(full_log["last_auth"].is_valid())
    pq.write_table(without_auth.drop_columns("last_auth"), log_dir / "1.parquet")
    stream_hourly_activity(spark, tmp_path, output=tmp_path / "out")
    pq.write_table(pa.concat_tables([with_auth, without_auth]), log_dir / "2.parquet")

    assert_same_table(
        *(
            cleaning.clean_events(Catalog(spark, data_dir).logs())
            for data_dir in (tmp_path, awkward_dir)
        )
    )
    streamed_df = stream_hourly_activity(spark, tmp_path, output=tmp_path / "out")
    assert_same_table(
        streamed_df, run_sql(awkward_dir, sql.statement("stream_hourly_activity"))
    )


def test_deduplication_ignores_map_entry_order(spark, tmp_path):
    tags = (
        "map('a', 1, 'b', 2), map('b', 2, 'a', 1), map('a', 1, 'b', NULL), map(), NULL"
    )
    log_df = create_log_df(spark, [event("1", 0)]).selectExpr(
        "*", f"explode(array({tags})) AS tags"
    )
    for name in ("listen_log", "listen_sample"):
        log_df.selectExpr("*", "array(struct(tags)) AS nested").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert build_user_features(spark, tmp_path).first().total_events == 4


def test_fields_colliding_with_column_names_are_renamed(spark, tmp_path):
    line = {"userId": "1", "page": "Home", "Page": "x", "source": "web"}
    log_df = read_log(
        spark, write_lines(tmp_path / "log.json", line), fields=["Page", "source"]
    )
    events_df = cleaning.clean_events({"only": log_df})
    assert rows(events_df, "page", "Page_", "source", "source_") == [
        ("Home", "x", "only", "web")
    ]


def test_line_ids_are_unique_and_ordered_across_files_and_splits(spark, tmp_path):
    for name, start in (("b c.json", 3000), ("a.json", 0)):
        write_lines(tmp_path / name, *map(str, range(start, start + 3000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    numbered_lines = rows(read_lines(session, tmp_path), "line_id", "line")
    assert [int(line) for _, line in numbered_lines] == list(range(6000))
    assert len(dict(numbered_lines)) == 6000


def test_rerun_overwrites_events_and_quarantine(spark, tmp_path):
    clean_logs({"log": create_log_df(spark, [event("1", 0), event(None, 0)])}, tmp_path)
    events_df, _ = clean_logs(
        {"log": create_log_df(spark, [event("2", 10**12)])}, tmp_path
    )
    assert rows(events_df, "user_id") == [("2",)]
    assert read_table(spark, tmp_path / "quarantine").isEmpty()


def test_cleaning_is_idempotent(spark, awkward_dir):
    logs = Catalog(spark, awkward_dir).logs()
    events_df = cleaning.clean_events(logs)
    cleaned_logs = {
        source: events_df.filter(events_df.source == source).drop("source")
        for source in logs
    }
    assert_same_table(cleaning.clean_events(cleaned_logs), events_df)


@pytest.mark.parametrize(
    "line, column, expected",
    [
        (
            '{"userId": 123456789012345678901234567890}',
            "user_id",
            "123456789012345678901234567890",
        ),
        ('{"userId": " 007"}', "user_id", " 007"),
        ('{"userid": "7"}', "user_id", None),
        ('{"page": "Home", "page": null}', "page", None),
        ('{"song": "s\\u00e9\\n\\"x\\""}', "song", 's\u00e9\n"x"'),
        ('{"song": ""}', "song", ""),
        ('{"device": {"status": 500}}', "status", None),
        ('{"status": "OK", "length": "2.5"}', "length", 2.5),
    ],
)
@pytest.mark.parametrize("line_format", [LineFormat(), LineFormat(keep_others=True)])
def test_fields_are_cast_independently(spark, line_format, line, column, expected):
    row = parse_lines(
        create_small_dataframe(spark, [{"line": line}], "line string"), line_format
    ).first()
    assert (row.parsed, row[column]) == (True, expected)
