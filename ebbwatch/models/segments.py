"""Behavioural segmentation with k-means on standardised features. Clustering does not use the label."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ebbwatch.config import SEED
from ebbwatch.functions.sql import named_columns
from ebbwatch.models.training import TrainingSet, build_feature_vector
from ebbwatch.runtime import map_concurrently, materialize

# K-means has converged once no centroid moves by more than this many standard deviations.
KMEANS_TOLERANCE = 0.02


class Segmentation(NamedTuple):
    """Segment assignments per user, and the mean and scaling parameters per segment and feature."""

    users: DataFrame
    means: DataFrame


def _assign_segments(
    points_df: DataFrame, training_set: TrainingSet, n_segments: int, seeds: range
) -> DataFrame:
    """Assign segments using the lowest-cost k-means run, since a single run can hit a poor local optimum."""
    # MLlib fails if it finds fewer than k initial centroids; each initialisation step finds another.
    k = (
        training_set.records.selectExpr(*training_set.scaler.features)
        .distinct()
        .limit(n_segments)
        .count()
    )
    if k < 2:
        return points_df.selectExpr("*", "0 AS segment")
    vectors_df = training_set.vectors()

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            maxIter=100,
            tol=KMEANS_TOLERANCE,
            predictionCol="segment",
        )
        return estimator.fit(vectors_df)

    models = map_concurrently(points_df.sparkSession, fit_kmeans, seeds)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        points_df
    )


def segment_users(
    df: DataFrame, n_segments: int = 6, seed: int = SEED, n_init: int = 2
) -> Segmentation:
    """Assign each user a segment, with the distance to its centroid and the segment's size and churn rate."""
    training_set = TrainingSet.of(df)
    points_df = df.select("user_id", "churn", build_feature_vector(training_set.scaler))
    assigned_df = _assign_segments(
        points_df, training_set, n_segments, range(seed, seed + n_init)
    )
    members_df = assigned_df.withColumn("point", vector_to_array(assigned_df.features))

    feature_indices = range(len(training_set.scaler.features))
    centroid_expr = f"array({', '.join(f'avg(point[{i}])' for i in feature_indices)})"
    summary_df = materialize(
        members_df.groupBy("segment").agg(
            *named_columns(
                centre=centroid_expr,
                segment_users="count(*)",
                segment_churn_rate="avg(churn)",
            )
        )
    )
    squared_distance = "aggregate(zip_with(point, centre, (x, mean) -> x - mean), 0D, (sum, gap) -> sum + gap * gap)"
    users_df = members_df.join(summary_df, "segment").selectExpr(
        "user_id",
        "segment",
        f"sqrt({squared_distance}) AS distance",
        "segment_users",
        "segment_churn_rate",
    )
    means_df = summary_df.selectExpr(
        "segment", "posexplode(centre) AS (input_no, segment_mean)"
    ).join(training_set.scaler.to_table(df.sparkSession), "input_no")
    return Segmentation(users_df, means_df)
