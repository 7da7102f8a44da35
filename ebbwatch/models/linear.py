"""Logistic regression as an interpretable baseline for the forest.

The model is fitted with Newton's method. With two dozen coefficients the Hessian is tiny, and the fit
converges to machine precision in about seven passes over the data, versus over 100 for a gradient method.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.models.training import TrainingSet
from ebbwatch.runtime import create_small_dataframe

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the remaining error is about the square of the last step.
_CONVERGENCE_TOLERANCE = 1e-6


def _compute_partition_loss_terms(
    batches: Iterator[pa.RecordBatch], coefs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted log loss, gradient and Hessian, flattened into (index, value) rows."""
    loss = 0.0
    gradient = np.zeros(len(coefs))
    hessian = np.zeros((len(coefs), len(coefs)))
    for batch in batches:
        inputs = (
            batch["inputs"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(coefs))
        )
        label = batch["churn"].to_numpy()
        weight = batch["weight"].to_numpy()
        margin = inputs @ coefs
        log_normalizer = np.logaddexp(0, margin)
        probability = np.exp(margin - log_normalizer)
        loss += weight @ (log_normalizer - label * margin)
        gradient += (weight * (probability - label)) @ inputs
        hessian += (inputs.T * (weight * probability * (1 - probability))) @ inputs
    sums = np.concatenate([[loss], gradient, hessian.ravel()])
    yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})


def _aggregate_loss_terms(df: DataFrame, coefs: np.ndarray) -> np.ndarray:
    partials = df.mapInArrow(
        lambda batches: _compute_partition_loss_terms(batches, coefs),
        "cell bigint, part double",
    )
    return np.array(
        [total for _, total in sorted(partials.groupBy("cell").sum("part").collect())]
    )


def _fit_logistic_regression(training: TrainingSet, l2_penalty: float) -> np.ndarray:
    """Fit the model and return the feature coefficients, followed by the intercept."""
    inputs_expr = (
        f"array({', '.join(training.scaler.expressions().values())}, 1D) AS inputs"
    )
    df = training.records.selectExpr(
        inputs_expr, "churn", f"{training.weight} AS weight"
    )
    ridge = np.array([2 * l2_penalty] * len(training.scaler.features) + [0])
    coefs = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        trial_coefs = coefs + step
        loss, gradient, hessian = np.split(
            _aggregate_loss_terms(df, trial_coefs) / training.size, [1, 1 + len(ridge)]
        )
        objective = loss[0] + ridge @ trial_coefs**2 / 2
        if objective > best_objective and not np.isclose(
            objective, best_objective, rtol=1e-12, atol=0
        ):
            step = step / 2
            continue
        coefs, best_objective = trial_coefs, objective
        step = -np.linalg.solve(
            hessian.reshape(len(ridge), -1) + np.diag(ridge), gradient + ridge * coefs
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefs + step
    raise ArithmeticError(
        f"the logistic regression did not converge in {MAX_ITERATIONS} passes"
    )


def compute_odds_ratios(records: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Compute the churn odds ratio for a one standard deviation increase in each feature.

    The fit minimises the class-balanced mean log loss plus ``l2_penalty`` times the sum of squared feature
    coefficients. The result includes an 'intercept' row, and is empty unless both classes are present.
    """
    training, rows = TrainingSet.of(records), []
    if training.has_both_classes:
        ratios = zip(
            [*training.scaler.features, "intercept"],
            np.exp(_fit_logistic_regression(training, l2_penalty)),
        )
        rows = [{"term": term, "odds_ratio": ratio} for term, ratio in ratios]
    return create_small_dataframe(
        records.sparkSession, rows, "term string, odds_ratio double"
    )
