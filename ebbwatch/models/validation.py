"""Stratified cross-validation, hyperparameter grid search and recursive feature elimination."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import ForestSettings
from ebbwatch.functions.sql import named_columns
from ebbwatch.models.scoring import score_with_models
from ebbwatch.models.training import TrainingSet, fit_model
from ebbwatch.operators.evaluation import roc_auc
from ebbwatch.operators.preparation import (
    compute_feature_moments,
    with_stratified_folds,
)
from ebbwatch.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    create_small_dataframe,
)
from ebbwatch.schema import get_feature_names


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


class CrossValidation:
    """A fixed stratified k-fold split for comparing any number of models.

    The scaler, class weights and trees are always fitted without the held-out fold. Folds are
    fitted concurrently, as far as the cache budget allows.
    """

    def __init__(
        self, df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> None:
        self.spark = df.sparkSession
        self.folds = range(settings.cv_folds)
        self.features = get_feature_names(df.columns)
        labelled_df = df.selectExpr("user_id", *self.features, "churn")
        self.records = materialize(
            with_stratified_folds(labelled_df, settings.cv_folds, settings.seed)
        )
        moments = compute_feature_moments(
            self.records, ["fold", "churn"], self.features
        )
        self._training = [
            TrainingSet.from_moments(
                self._others(fold), self.features, moments[moments.fold != fold]
            )
            for fold in self.folds
        ]

    def _others(self, fold: int) -> DataFrame:
        return self.records.filter(f"fold != {fold}")

    def _held_out(self, fold: int) -> DataFrame:
        return self.records.filter(f"fold = {fold}")

    def scores(
        self,
        model_settings: Mapping[str, ForestSettings],
        features: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``user_id``, ``churn``, ``fold`` and one out-of-fold probability column per model name."""
        features = features or self.features
        tasks = list(product(self.folds, model_settings))
        fitted_models = map_concurrently(
            self.spark,
            lambda task: fit_model(
                self._training[task[0]].restricted_to(features), model_settings[task[1]]
            ),
            tasks,
            self._training[0].fits_at_once(
                max(
                    (settings.max_depth for settings in model_settings.values()),
                    default=0,
                )
            ),
        )
        fold_dfs = [self._held_out(fold) for fold in self.folds]
        for (fold, name), model in zip(tasks, fitted_models):
            fold_dfs[fold] = model.score(fold_dfs[fold], name)
        return _union_all(
            fold_df.select("user_id", "churn", "fold", *model_settings)
            for fold_df in fold_dfs
        )

    def grid_scores(
        self, settings: ForestSettings, depths: Sequence[int], leaf_sizes: Sequence[int]
    ) -> DataFrame:
        """Return out-of-fold ``churn_prob`` for every combination of ``max_depth`` and ``min_samples_leaf``.

        Trees are grown top-down, so a deep forest contains the shallower ones. Only the deepest is
        fitted for each leaf size and fold, then truncated to the other depths.
        """

        def fit_and_score(task: tuple[int, int]) -> DataFrame:
            leaf_size, fold = task
            deepest_settings = replace(
                settings, max_depth=max(depths), min_samples_leaf=leaf_size
            )
            forest = fit_model(self._training[fold], deepest_settings).to_forest(
                self.spark
            )
            forests_by_depth = {depth: forest.cut_back(depth) for depth in depths}
            scores_df = score_with_models(
                self._held_out(fold), forests_by_depth, "max_depth", ["fold", "churn"]
            )
            return scores_df.withColumn("min_samples_leaf", F.lit(leaf_size))

        max_concurrency = self._training[0].fits_at_once(max(depths))
        return _union_all(
            map_concurrently(
                self.spark,
                fit_and_score,
                product(leaf_sizes, self.folds),
                max_concurrency,
            )
        )


def eliminate_features(
    df: DataFrame, settings: ForestSettings = ForestSettings(), step: int = 5
) -> DataFrame:
    """Run recursive feature elimination, dropping the ``step`` least important features each round.

    Returns one row per ``round_no`` and remaining feature, with its ``importance``, whether it is
    ``dropped`` after that round, and the feature set's ``mean_auc``. All rounds use the same folds.
    """
    spark = df.sparkSession
    cv, full_training_set = run_concurrently(
        spark, lambda: CrossValidation(df, settings), lambda: TrainingSet.of(df)
    )
    remaining, rankings, score_dfs = list(cv.features), [], []
    for round_no, n_features in enumerate(range(len(remaining), 0, -step), start=1):
        importances, out_of_fold_df = run_concurrently(
            spark,
            lambda: fit_model(
                full_training_set.restricted_to(remaining), settings
            ).importances(),
            lambda: cv.scores({"churn_prob": settings}, remaining),
        )
        sorted_by_importance = sorted(
            remaining, key=lambda name: (importances[name], name)
        )
        dropped = sorted_by_importance[:step] if n_features > step else []
        rankings += [
            {
                "round_no": round_no,
                "feature": name,
                "importance": importance,
                "dropped": name in dropped,
            }
            for name, importance in importances.items()
        ]
        score_dfs.append(out_of_fold_df.withColumn("round_no", F.lit(round_no)))
        remaining = [name for name in remaining if name not in dropped]

    fold_auc_df = roc_auc(_union_all(score_dfs), ["round_no", "fold"])
    mean_auc_df = fold_auc_df.groupBy("round_no").agg(
        *named_columns(mean_auc="avg(roc_auc)")
    )
    schema = "round_no int, feature string, importance double, dropped boolean"
    return create_small_dataframe(spark, rankings, schema).join(
        mean_auc_df, "round_no", "left"
    )
