"""Tests for exporting clean events as gzipped CSV. All events are synthetic."""

from __future__ import annotations

import csv
import gzip
import io

from ebbwatch.plans.ingestion import export_clean_csv
from ebbwatch.schema import EVENT_TYPES
from tests.support import rows, write_parquet

LOG_SCHEMA = ", ".join(["line_no bigint", *map(" ".join, EVENT_TYPES.items())])
TITLES = [
    "NA",
    "null",
    ' "live", at last ',
    "two\r\nlines\n",
    "back\\slash",
    "é\U0001f3b5",
]


def test_export_writes_gzipped_csv_and_overwrites_uncompressed_output(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "export"
    events = [
        {"line_no": n, "user_id": "007", "ts": n, "song": TITLES[n % 6]}
        for n in range(3000)
    ]
    write_parquet(data_dir / "listen_log.parquet", events, LOG_SCHEMA)
    write_parquet(data_dir / "listen_sample.parquet", [], LOG_SCHEMA)
    expected = [(event["line_no"], "007", event["song"]) for event in events]

    uncompressed_df = export_clean_csv(
        spark, str(data_dir), output_dir, compressed=False
    )
    assert rows(uncompressed_df, "line_no", "user_id", "song") == expected
    uncompressed_bytes = sum(part.stat().st_size for part in output_dir.glob("*.csv"))
    for _ in range(2):
        exported_df = export_clean_csv(spark, str(data_dir), output_dir)

    assert rows(exported_df, "line_no", "user_id", "song") == expected
    parts = [part.read_bytes() for part in output_dir.glob("part-*")]
    assert 3 * sum(map(len, parts)) < uncompressed_bytes
    buffers = (
        io.StringIO(gzip.decompress(part).decode(), newline="") for part in parts
    )
    stdlib_rows = [row for buffer in buffers for row in csv.DictReader(buffer)]
    assert (
        sorted(
            (int(row["line_no"]), row["user_id"], row["song"]) for row in stdlib_rows
        )
        == expected
    )
