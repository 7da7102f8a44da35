"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ebbwatch.runtime import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Keep several partitions in small shuffles, so tests exercise merging results across partitions.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset with about 40,000 events and 1,200 labelled users."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of ties, boundary values and malformed rows, and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write(folder)
    return str(folder)
