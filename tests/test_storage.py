"""Tests for reading stored tables after committed, replayed and interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from ebbwatch.operators.features import add_tallies
from ebbwatch.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_dataframe,
)
from ebbwatch.sources import storage
from ebbwatch.sources.csv_files import write_csv
from ebbwatch.sources.incremental import KeyedTable, MergedTable, StepTable
from ebbwatch.sources.tables import (
    UnfinishedTableError,
    read_table,
    overwrite_partitions,
    write_table,
)
from tests.support import record, rows, stopping_before


def pairs(spark, **values):
    return create_small_dataframe(
        spark,
        [{"user_id": k, "n": n} for k, n in values.items()],
        "user_id string, n bigint",
    )


def test_reading_partially_written_table_raises(spark, tmp_path):
    write_table(pairs(spark, a=1), tmp_path / "table")
    with stopping_before("table"):
        write_table(pairs(spark, a=2), tmp_path / "table")
    with pytest.raises(UnfinishedTableError):
        read_table(spark, tmp_path / "table")


def test_uncommitted_step_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = StepTable(spark, tmp_path, partition_by=["n"])
    table.append(pairs(spark, a=1))
    with stopping_before("step=1"):
        table.append(pairs(spark, lost=2))
    assert rows(table.read()) == [("a", 1)]
    table.append(pairs(spark, b=3))
    table.append(pairs(spark))
    assert (table.steps(), rows(table.read())) == ([0, 1, 2], [("a", 1), ("b", 3)])


def test_merged_table_preserves_sums_across_compaction_and_replay(spark, tmp_path):
    table = MergedTable(spark, tmp_path, add_tallies, fan_in=2)
    for step in (0, 1, 1, 2, 2, 3, 3, 4):
        table.upsert(step, pairs(spark, a=1, **{f"only_{step}": step}))
    assert rows(table.read()) == [
        ("a", 5),
        *((f"only_{step}", step) for step in range(5)),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "step=3",
        "step=4",
    }


@pytest.mark.parametrize("fan_in", [2, 32])
def test_keyed_table_keeps_latest_version_and_applies_deletes(spark, tmp_path, fan_in):
    table = KeyedTable(spark, tmp_path, ["user_id"], fan_in)
    table.upsert(0, pairs(spark, a=1, b=1, c=1))
    table.upsert(1, pairs(spark, a=2), replacing=pairs(spark, a=1, b=1))
    table.upsert(2, pairs(spark, d=3), replacing=pairs(spark, c=1))
    assert rows(table.read()) == [("a", 2), ("d", 3)]
    table.upsert(3, pairs(spark, b=4))
    assert rows(table.read()) == [("a", 2), ("b", 4), ("d", 3)]
    assert rows(table.read(before=2)) == [("a", 2), ("c", 1)]
    table.upsert(4, pairs(spark), replacing=pairs(spark, a=2))
    table.upsert(5, pairs(spark, e=5))
    assert rows(table.read()) == [("b", 4), ("d", 3), ("e", 5)]


def test_compacted_steps_are_read_from_few_directories_without_listing(
    spark, tmp_path, monkeypatch
):
    table = StepTable(spark, tmp_path, partition_by=["n"])
    for step in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(step, pairs(spark, a=step % 2))
        table.pack(step, fan_in=2)
    expected = sorted(("a", step % 2, step) for step in range(7))
    with monkeypatch.context() as patched:
        patched.delattr(storage, "subfolders_holding")
        assert (table.steps(), rows(table.scan())) == (list(range(7)), expected)
        assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 3
    storage.write_text(spark, tmp_path / "_packs.json", "[3, ")
    assert rows(table.scan()) == expected


def test_overwrite_partitions_replaces_only_matching_partitions(spark, tmp_path):
    overwrite_partitions(pairs(spark, a=1, b=2), tmp_path, by=["n"])
    overwrite_partitions(pairs(spark, c=2), tmp_path, by=["n"])
    assert rows(read_table(spark, tmp_path)) == [("a", 1), ("c", 2)]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    skewed_df = session.range(0, 300_000, 1, 8).selectExpr(
        "xxhash64(id) AS x", "int(id % 100 = 0) AS n"
    )
    StepTable(session, tmp_path, partition_by=["n"]).append(skewed_df)
    assert len(list((tmp_path / "step=0" / "n=0").glob("*.parquet"))) >= 4


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert outer_df.count() == 3 and not any(file.exists() for file in files)


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(pairs(spark, a=1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
