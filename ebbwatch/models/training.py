"""Train class-balanced tree ensembles with MLlib."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.config import BoostingSettings, ForestSettings
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.models.forest import NODE_COLUMNS, Forest, fetch_nodes
from ebbwatch.operators.preparation import Scaler, compute_feature_moments
from ebbwatch.runtime import MAX_CONCURRENT_JOBS, new_scratch_path
from ebbwatch.schema import get_feature_names
from ebbwatch.sources import storage

# Target partition size for large tables, since each partition caches a bootstrap count per row and tree.
ROWS_PER_PARTITION = 250_000

# Up to this depth, training traverses each tree from the root for every row and level. Deeper forests
# enable node ID caching, which builds the same trees faster but uses about three times the cache.
MAX_WALKED_DEPTH = 5

_SCALING_DIGITS = 10
_WEIGHT_STEP = 2.0**-16


class _LightweightForestModel(RandomForestRegressionModel):
    """Random forest model that skips wrapping every tree after fitting, which takes seconds."""

    trees = property(RandomForestRegressionModel.trees.func)


class _LightweightForestRegressor(RandomForestRegressor):
    """Random forest estimator that returns a ``_LightweightForestModel``."""

    def _create_model(self, java_model: JavaObject) -> _LightweightForestModel:
        return _LightweightForestModel(java_model)


def build_feature_vector(scaler: Scaler) -> Column:
    """Build MLlib's ``features`` vector from standardised inputs, replacing null or non-finite values with 0."""
    feature_exprs = ", ".join(
        f"coalesce({finite_or_null(expr)}, 0D)"
        for expr in scaler.expressions().values()
    )
    return array_to_vector(F.expr(f"array({feature_exprs})")).alias("features")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled records with their fitted scaler and class weights."""

    records: DataFrame
    scaler: Scaler
    weights: Mapping[int, float]
    size: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] | None = None) -> TrainingSet:
        """Fit the scaler and class weights, using all feature columns by default."""
        features = features or get_feature_names(df.columns)
        return cls.from_moments(
            df, features, compute_feature_moments(df, ["churn"], features)
        )

    @classmethod
    def from_moments(
        cls, df: DataFrame, features: Sequence[str], moments: pd.DataFrame
    ) -> TrainingSet:
        """Build a training set from per-label ``compute_feature_moments`` output, without scanning ``df``."""
        class_counts = (
            moments[moments.churn.isin([0, 1]) & (moments.input_no == 0)]
            .groupby("churn")
            .n_rows.sum()
        )
        class_weights = class_counts.sum() / (len(class_counts) * class_counts)
        return cls(
            df,
            Scaler.from_moments(moments, features),
            class_weights.to_dict(),
            int(class_counts.sum()),
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the data contains both churned and retained users."""
        return len(self.weights) == 2

    @property
    def weight(self) -> str:
        """SQL expression for a row's class weight."""
        retained_weight, churned_weight = (
            literal(self.weights.get(label, 1.0)) for label in (0, 1)
        )
        return f"if(churn = 1, {churned_weight}, {retained_weight})"

    def restricted_to(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy that uses only the given features."""
        return replace(self, scaler=self.scaler.restricted_to(features))

    def without_noise(self) -> TrainingSet:
        """Return a copy with rounded scaling parameters and weights quantised to sum exactly in any order.

        A split can depend on the last bit of either, so summation order could otherwise change a tree.
        """
        weights = {
            label: round(weight / _WEIGHT_STEP) * _WEIGHT_STEP
            for label, weight in self.weights.items()
        }
        return replace(
            self, scaler=self.scaler.rounded(_SCALING_DIGITS), weights=weights
        )

    def fits_at_once(self, depth: int) -> int:
        """Return the maximum number of concurrent fits. Deep fits share a cache budget of one full partition per core."""
        if depth <= MAX_WALKED_DEPTH:
            return MAX_CONCURRENT_JOBS
        max_cached_rows = (
            self.records.sparkSession.sparkContext.defaultParallelism
            * ROWS_PER_PARTITION
        )
        return max(1, min(MAX_CONCURRENT_JOBS, max_cached_rows // max(self.size, 1)))

    def vectors(self, settings: ForestSettings = ForestSettings()) -> DataFrame:
        """Return the training data as ``features``, ``label`` and ``weight`` columns.

        MLlib's sampling depends on partitioning and row order. Both are derived from a hash of the seed,
        key and values, so fits are deterministic across file layouts, clusters and task retries. Values
        are hashed at single precision to mask floating-point error from aggregation.
        """
        n_partitions = max(
            settings.min_partitions, math.ceil(self.size / ROWS_PER_PARTITION)
        )
        columns = [*self.scaler.features, "churn"]
        key_cols = ["user_id"] if "user_id" in self.records.columns else []
        row_hash = F.xxhash64(
            F.lit(settings.seed),
            *key_cols,
            *(F.col(name).cast("float") for name in columns),
        )
        return (
            self.records.select(*columns, row_hash.alias("_draw"))
            .repartition(n_partitions, "_draw")
            .sortWithinPartitions("_draw")
            .select(
                build_feature_vector(self.scaler),
                *named_columns(label="double(churn)", weight=self.weight),
            )
        )


@dataclass(frozen=True)
class FittedModel:
    """An MLlib ensemble and its scaler. ``ensemble`` is None unless the training data had both classes."""

    scaler: Scaler
    ensemble: RandomForestRegressionModel | GBTClassificationModel | None

    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        """Add the churn probability as ``output_col``, or 0 if there is no ensemble."""
        if self.ensemble is None:
            return df.withColumn(output_col, F.lit(0.0))
        scored_df = self.ensemble.transform(
            df.select("*", build_feature_vector(self.scaler))
        )
        if isinstance(self.ensemble, GBTClassificationModel):
            probability = vector_to_array(F.col("probability"))[1]
        else:
            probability = F.expr("least(greatest(prediction, 0D), 1D)")
        temp_cols = [column for column in scored_df.columns if column not in df.columns]
        return scored_df.withColumn(output_col, probability).drop(*temp_cols)

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, averaged over trees with at least one split."""
        if self.ensemble is None:
            return dict.fromkeys(self.scaler.features, 0.0)
        return dict(
            zip(
                self.scaler.features,
                self.ensemble.featureImportances.toArray().tolist(),
            )
        )

    def to_forest(self, spark: SparkSession) -> Forest:
        """Convert a fitted random forest to the tabular format used for storage and serving."""
        if isinstance(self.ensemble, GBTClassificationModel):
            raise TypeError("only random forests have a table form")
        if self.ensemble is None:
            zero_churn_leaf = pd.DataFrame(
                [(0, 1, True, -1, 0.0, 1.0, 0.0)], columns=NODE_COLUMNS
            )
            return Forest(self.scaler, zero_churn_leaf)
        return Forest(self.scaler, _extract_node_table(spark, self.ensemble))


def fit_model(
    training_set: TrainingSet, settings: ForestSettings = ForestSettings()
) -> FittedModel:
    """Fit a random forest, or gradient-boosted trees if given ``BoostingSettings``.

    The forest is trained with MLlib's regressor on the 0/1 label. The variance of a binary label is
    half its Gini impurity, so the splits are Gini splits and a leaf's mean is its churn probability.
    MLlib's classifier would merge sibling leaves that predict the same class, losing the
    probability differences needed to rank users.
    """
    if not training_set.has_both_classes:
        return FittedModel(training_set.scaler, None)
    training_set = training_set.without_noise()
    common_params = {
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_samples_leaf,
        "weightCol": "weight",
        "seed": settings.seed,
    }
    if isinstance(settings, BoostingSettings):
        estimator = GBTClassifier(
            maxIter=settings.n_estimators,
            stepSize=settings.learning_rate,
            **common_params,
        )
    else:
        max_features = str(math.isqrt(len(training_set.scaler.features)))
        estimator = _LightweightForestRegressor(
            numTrees=settings.n_estimators,
            featureSubsetStrategy=max_features,
            **common_params,
        )
        estimator.setCacheNodeIds(
            settings.max_depth > MAX_WALKED_DEPTH
        ).setCheckpointInterval(-1)
    return FittedModel(
        training_set.scaler, estimator.fit(training_set.vectors(settings))
    )


def fit_forest(df: DataFrame, settings: ForestSettings = ForestSettings()) -> Forest:
    """Fit the scaler, class weights and random forest, and return the model in tabular format."""
    return fit_model(TrainingSet.of(df), settings).to_forest(df.sparkSession)


def _extract_node_table(
    spark: SparkSession, model: RandomForestRegressionModel
) -> pd.DataFrame:
    """Extract an MLlib forest's nodes. Node weights are only accessible from Python via the saved model."""
    path = new_scratch_path(spark)
    model.save(path)
    saved_df = spark.read.parquet(storage.join(path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = saved_df.select(
        "id",
        "leftChild",
        "rightChild",
        *named_columns(
            tree_no="treeID",
            is_leaf="leftChild < 0",
            input_no="split.featureIndex",
            cut="coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            weight_stay="greatest(impurityStats[0] - impurityStats[1], 0D)",
            weight_churn="greatest(impurityStats[1], 0D)",
        ),
    )
    nodes = fetch_nodes(nodes).sort_values(["tree_no", "id"], ignore_index=True)

    # MLlib numbers each tree's nodes from 0 in depth-first order; renumber them in level order.
    tree_offsets = nodes.index.to_numpy() - nodes.id.to_numpy()
    split_indices = np.flatnonzero(~nodes.is_leaf)
    left, right = (
        (tree_offsets + nodes[child_col].to_numpy())[split_indices]
        for child_col in ("leftChild", "rightChild")
    )
    node_no = np.ones(len(nodes), np.int32)
    for _ in range(model.getMaxDepth()):
        node_no[left], node_no[right] = (
            2 * node_no[split_indices],
            2 * node_no[split_indices] + 1,
        )
    return nodes.assign(node_no=node_no)[NODE_COLUMNS]
