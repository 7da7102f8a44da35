"""Tests for running totals and exact quantiles, checked against plain Python implementations."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest

from ebbwatch.functions.time import MAX_EPOCH_MS
from ebbwatch.operators.ordered import (
    SLICE_COLUMN,
    with_running_totals,
    assign_range_slices,
    with_shuffled_positions,
)
from ebbwatch.operators.sessions import compute_subscription_periods
from ebbwatch.operators.snapshots import compute_exact_snapshots
from ebbwatch.runtime import materialize, create_small_dataframe
from tests.support import rows


def test_running_totals_carry_across_slices_with_ties_and_null_groups(spark):
    rng = Random(5)
    data = [
        {
            "g": rng.choice("aaab") if n % 9 else None,
            "s": n % 3,
            "x": rng.randrange(400),
            "n": n,
        }
        for n in range(1500)
    ]
    df = create_small_dataframe(spark, data, "g string, s int, x int, n bigint")
    sliced_df = materialize(assign_range_slices(df, ["g", "x"]))
    assert sliced_df.filter("g = 'a'").select(SLICE_COLUMN).distinct().count() > 2

    totals = with_running_totals(
        sliced_df, ["g"], ["x"], {"all": "n", "own": "n"}, within={"own": ["s"]}
    ).collect()
    assert len(totals) == len(data)
    for row in totals:
        group_rows = [d for d in data if d["g"] == row.g]
        for name, window_rows in {
            "all": group_rows,
            "own": [d for d in group_rows if d["s"] == row.s],
        }.items():
            assert row[f"{name}_below"] == sum(
                d["n"] for d in window_rows if d["x"] < row.x
            )
            assert row[f"{name}_upto"] == sum(
                d["n"] for d in window_rows if d["x"] <= row.x
            )
            assert row[f"{name}_total"] == sum(d["n"] for d in window_rows)


def test_skewed_group_is_distributed_across_slices(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, id % 7, 9) AS g", "hash(id) AS x"
    )
    slice_sizes = [
        row["count"]
        for row in assign_range_slices(skewed_df, ["g", "x"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert max(slice_sizes) < 60_000 / 4


def test_shuffled_positions_are_a_permutation_of_each_group(spark):
    df = spark.range(900).selectExpr("id", "id % 2 AS g")
    positions_df = with_shuffled_positions(df, ["g"], "id", seed=1)
    assert rows(positions_df, "g", "position", "group_size") == [
        (g, n, 450) for g in (0, 1) for n in range(450)
    ]


def test_subscription_periods_of_skewed_user_are_merged_across_slices(spark):
    rng = Random(8)
    levels = [
        level
        for _ in range(60)
        for level in [rng.choice("fp")] * rng.choice([1, 2, 900])
    ]
    events = sorted((n // 2, level) for n, level in enumerate(levels))
    data = [{"user_id": "venue", "ts": ts, "level": level} for ts, level in events]
    periods_df = compute_subscription_periods(
        create_small_dataframe(spark, data, "user_id string, ts bigint, level string")
    )

    runs = [list(run) for _, run in groupby(events, key=lambda event: event[1])]
    end_timestamps = [*(run[0][0] for run in runs[1:]), None]
    expected = [
        (n, *run[0], end_ts, len(run))
        for n, (run, end_ts) in enumerate(zip(runs, end_timestamps), start=1)
    ]
    assert (
        rows(periods_df, "spell_no", "from_ts", "level", "to_ts", "n_events")
        == expected
    )


TIME_SETS = {
    "one event": [7],
    "two far apart": [0, MAX_EPOCH_MS],
    "around zero": [-(2**40), -5, -5, -1, 0, 3, 2**28, 2**28 + 1],
    "crowded into minutes": [
        1_700_000_000_000 + n * n % 400_009 for n in range(90_000)
    ],
    "mostly one instant": [1_700_000_000_000] * 50_000 + list(range(0, 10**13, 10**9)),
}


@pytest.mark.parametrize("name", TIME_SETS)
def test_snapshots_are_exact_interpolated_quantiles(spark, name):
    timestamps = sorted(TIME_SETS[name])
    quantiles = [0, 0.1, 0.333, 0.7, 0.8, 1]

    def interpolate_quantile(q: float) -> int:
        position = Fraction(str(q)) * (len(timestamps) - 1)
        low = timestamps[math.floor(position)]
        high = timestamps[math.ceil(position)]
        return math.floor(low + (high - low) * (position - math.floor(position)))

    events_df = create_small_dataframe(
        spark, [{"ts": ts} for ts in [None, *TIME_SETS[name]]], "ts bigint"
    )
    assert compute_exact_snapshots(events_df, quantiles) == [
        interpolate_quantile(q) for q in quantiles
    ]
