"""Preprocessing for model training: feature scaling, class weights and stratified folds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.functions.sql import literal, named_columns, quoted
from ebbwatch.operators.ordered import with_shuffled_positions
from ebbwatch.operators.records import IS_LABELLED, feature_name_expr, unpivot_features
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import FEATURES


def compute_scaler_statistics(
    records: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mean and population standard deviation of each feature's finite values. Constants get scale 1."""
    is_constant = "min(value) <=> max(value)"
    return (
        unpivot_features(records, features=features)
        .selectExpr("input_no", f"{finite_or_null('value')} AS value")
        .groupBy("input_no")
        .agg(
            *named_columns(
                n_rows="count(*)",
                mean=f"if({is_constant}, coalesce(min(value), 0D), avg(value))",
                scale=f"if({is_constant}, 1D, stddev_pop(value))",
            )
        )
        .select(*named_columns(feature=feature_name_expr(features)), "*")
    )


def compute_feature_moments(
    records: DataFrame, group_by: Sequence[str], features: Sequence[str]
) -> pd.DataFrame:
    """Collect per-feature moments for a small number of groups. They can be pooled to scale any union of groups."""
    values = unpivot_features(records, group_by, features).withColumn(
        "value", F.expr(finite_or_null("value"))
    )
    moment_aggs = named_columns(
        n_rows="count(*)",
        n="count(value)",
        centre="avg(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )
    return values.groupBy(*group_by, "input_no").agg(*moment_aggs).toArrow().to_pandas()


def _compute_pooled_scaling(moments: pd.DataFrame) -> tuple[float, float]:
    """Return the pooled mean and scale of one feature from its per-group moments."""
    moments = moments[moments.n > 0]
    if moments.empty or moments.low.min() == moments.high.max():
        return float(max(moments.high, default=0)), 1.0
    with np.errstate(all="ignore"):
        mean = np.average(moments.centre, weights=moments.n)
        scale = np.sqrt(
            np.average(
                moments.variance + (moments.centre - mean) ** 2, weights=moments.n
            )
        )
    return float(mean), float(scale)


@dataclass(frozen=True)
class Scaler:
    """A model's ordered input features, with the means and scales used to standardise them."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_rows(cls, statistics: Iterable[Row]) -> Scaler:
        """Build a scaler from one row per feature, with ``input_no``, ``feature``, ``mean`` and ``scale``."""
        rows = sorted(statistics, key=lambda row: row.input_no)
        if not rows:
            raise LookupError("the model has no inputs")
        return cls(*zip(*((row.feature, row.mean, row.scale) for row in rows)))

    @classmethod
    def from_moments(cls, moments: pd.DataFrame, features: Sequence[str]) -> Scaler:
        """Build a scaler by pooling all groups in the given rows of ``compute_feature_moments`` output."""
        pooled = (
            _compute_pooled_scaling(moments[moments.input_no == i])
            for i in range(len(features))
        )
        return cls(tuple(features), *zip(*pooled))

    @classmethod
    def identity(cls, features: Sequence[str] = FEATURES) -> Scaler:
        """Return a no-op scaler with mean 0 and scale 1 for every feature."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def restricted_to(self, features: Sequence[str]) -> Scaler:
        """Return a scaler for a subset of the features, preserving their original order."""
        return Scaler(
            *zip(*(entry for entry in self._inputs() if entry[0] in features))
        )

    def rounded(self, digits: int) -> Scaler:
        """Return a copy with means and scales rounded to ``digits`` significant digits."""
        means, scales = (
            tuple(float(f"{x:.{digits}g}") for x in values)
            for values in (self.means, self.scales)
        )
        return Scaler(self.features, means, scales)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scaler to a DataFrame with the schema expected by ``from_rows``."""
        rows = [
            {"input_no": input_no, "feature": feature, "mean": mean, "scale": scale}
            for input_no, (feature, mean, scale) in enumerate(self._inputs())
        ]
        return create_small_dataframe(
            spark, rows, "input_no int, feature string, mean double, scale double"
        )

    def expressions(self) -> dict[str, str]:
        """Return a SQL expression that standardises each feature. Non-finite values become null."""
        return {
            feature: f"({finite_or_null(quoted(feature))} - {literal(mean)}) / {literal(scale)}"
            for feature, mean, scale in self._inputs()
        }

    def transform(self, records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Select ``keep_columns`` and the standardised features from a batch or streaming DataFrame."""
        return records.select(*keep_columns, *named_columns(**self.expressions()))

    def _inputs(self) -> list[tuple[str, float, float]]:
        return list(zip(self.features, self.means, self.scales))


def compute_class_weights(
    records: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, share and balanced class weight for each label within each group."""
    return (
        records.where(IS_LABELLED)
        .groupBy(*group_by)
        .agg(
            *named_columns(
                sizes="array(count_if(churn = 0), count_if(churn = 1))",
                total="count(*)",
            )
        )
        .selectExpr("*", "posexplode(sizes) AS (churn, n_rows)")
        .where("n_rows > 0")
        .selectExpr(
            *group_by,
            "churn",
            "n_rows",
            "n_rows / total AS share",
            "total / (size(array_remove(sizes, 0)) * n_rows) AS weight",
        )
    )


def with_stratified_folds(records: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Assign ``fold`` round-robin within each shuffled class, so per-class fold sizes differ by at most 1.

    The assignment depends only on the user IDs, their labels and the seed.
    """
    shuffled = with_shuffled_positions(records, ["churn"], "user_id", seed)
    return shuffled.selectExpr(*records.columns, f"int(position % {num_folds}) AS fold")
