"""Tests for compression of events materialized to scratch storage. All events are synthetic."""

from __future__ import annotations

from ebbwatch.operators.features import FEATURE_INPUT_COLUMNS
from ebbwatch.plans.inputs import open_data_folder
from tests.support import assert_same_table


def test_materialized_events_use_zstd_compression(spark, awkward_dir):
    data = open_data_folder(spark, awkward_dir)
    materialized_df = data.stored_events(*FEATURE_INPUT_COLUMNS)
    assert {name.split(".")[-2] for name in materialized_df.inputFiles()} == {"zstd"}
    assert_same_table(materialized_df, data.events(*FEATURE_INPUT_COLUMNS))
