"""Tests for isotonic calibration, using the min-max formula as a reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ebbwatch.operators.calibration import cross_calibrate
from ebbwatch.plans.evaluation import calibrate_scores
from ebbwatch.sources.tables import read_table
from tests.support import rows


def reference_isotonic_fit(scores: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the min-max formula and return the distinct scores and fitted values.

    The value at index i is the max over start <= i of the min over end >= i of the churn rate in [start, end].
    """
    counts = scores.groupby("churn_prob").churn.agg(["sum", "size"])
    cum_churners, cum_users = (
        np.append(0, counts[name].cumsum()) for name in ("sum", "size")
    )
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        rates = (cum_churners[start + 1 :] - cum_churners[start]) / (
            cum_users[start + 1 :] - cum_users[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return counts.index.to_numpy(), fitted


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_calibrates_out_of_fold_and_stores_curve_per_run(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    scores = calibrate_scores(spark, data_dir, output=tmp_path).toPandas()
    assert (
        len(scores)
        == pd.read_parquet(f"{data_dir}/holdout_scores.parquet").churn_prob.count()
    )
    curves = read_table(spark, tmp_path).toPandas()
    for run_id, run_scores in scores.groupby("run_id"):
        for fold, held_out in run_scores.groupby("fold"):
            other_folds = run_scores[run_scores.fold != fold]
            expected = (
                np.interp(held_out.churn_prob, *reference_isotonic_fit(other_folds))
                if len(other_folds)
                else np.nan
            )
            np.testing.assert_allclose(held_out.calibrated_prob, expected, atol=1e-12)
        curve = curves[curves.run_id == run_id]
        assert curve.n_rows.sum() == len(run_scores)
        np.testing.assert_allclose(
            curve.value, np.interp(curve.high, *reference_isotonic_fit(run_scores))
        )


def test_pools_violators_interpolates_and_clips_out_of_range_scores(spark):
    train_rows = [(1, 0, 0.2, 1), (1, 0, 0.4, 0), (1, 0, 0.8, 1)]
    held_out_rows = [(1, 1, score, 0) for score in (0.0, 0.4, 0.6, 0.8, 1.0)] + [
        (2, 1, 0.5, 1),
        (1, 1, None, 1),
    ]
    scores_df = spark.createDataFrame(
        train_rows + held_out_rows,
        "run_id long, fold int, churn_prob double, churn int",
    )
    actual = rows(
        cross_calibrate(scores_df).where("fold = 1"),
        "run_id",
        "churn_prob",
        "calibrated_prob",
    )
    assert [value for *_, value in actual] == pytest.approx(
        [0.5, 0.5, 0.75, 1, 1, None]
    )
