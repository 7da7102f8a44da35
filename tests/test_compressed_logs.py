"""Tests for compressed JSON Lines logs."""

from __future__ import annotations

from ebbwatch.schema import EVENT_TYPES, JSON_FIELDS
from ebbwatch.sources import json_lines
from ebbwatch.sources.logs import read_json_log
from tests.support import assert_same_table, event, create_log_df


def test_compressed_log_round_trips_and_respects_max_lines_per_file(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(json_lines, "MAX_COMPRESSED_LINES", 100)
    log_df = create_log_df(spark, [event("007", n) for n in range(250)]).drop("line_no")
    json_lines.write_json_lines(
        log_df.coalesce(1).withColumnsRenamed(JSON_FIELDS), tmp_path, "snappy"
    )
    assert len(list(tmp_path.glob("part-*.json.snappy"))) == 3
    actual_df = read_json_log(spark, tmp_path)
    assert_same_table(actual_df.select(*EVENT_TYPES), log_df)
    assert actual_df.select("line_no").distinct().count() == 250
