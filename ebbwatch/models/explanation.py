"""Global feature importances and per-user feature contributions for a forest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.config import SEED, SERVING_THRESHOLD
from ebbwatch.functions.numbers import to_double_array, round_to_nine_decimals
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.models.forest import Forest
from ebbwatch.operators.evaluation import roc_auc
from ebbwatch.operators.ordered import with_shuffled_positions
from ebbwatch.operators.records import feature_name_expr
from ebbwatch.runtime import materialize, create_small_dataframe

RANKING_SCHEMA = "feature string, importance double, place int"


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by descending importance, breaking ties by name. ``place`` is the 1-based rank."""
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        {"feature": name, "importance": importances[name], "place": rank}
        for rank, name in enumerate(ranking, start=1)
    ]
    return create_small_dataframe(spark, rows, RANKING_SCHEMA)


def compute_stored_model_importances(inputs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each feature's mean decrease in impurity, ranked within each stored model."""
    # A node's weighted Gini impurity is added to its own split's gain and subtracted from its parent's.
    gains = (
        nodes.selectExpr(
            "*", "2 * weight_stay * weight_churn / (weight_stay + weight_churn) AS cost"
        )
        .selectExpr(
            "run_id",
            "tree_no",
            """stack(2, if(is_leaf, 0, node_no), input_no, cost, int(node_no DIV 2), NULL, -cost)
                AS (split_no, split_input, gain)""",
        )
        .filter("split_no > 0")
        .repartition("run_id", "tree_no")
        .groupBy("run_id", "tree_no", "split_no")
        .agg(*named_columns(input_no="max(split_input)", gain="sum(gain)"))
        .filter("input_no IS NOT NULL")
        .selectExpr("*", "sum(gain) OVER (PARTITION BY run_id, tree_no) AS tree_gain")
        .groupBy("run_id", "input_no")
        .agg(
            *named_columns(
                shares="sum(if(tree_gain > 0, gain / tree_gain, 0))",
                n_splits="count(*)",
            )
        )
    )
    # Normalised gains sum to 1 per tree, so a model's total is its number of trees with positive gain.
    n_trees = "rint(sum(shares) OVER (PARTITION BY run_id))"
    importance_window = f"PARTITION BY run_id ORDER BY {round_to_nine_decimals('importance')} DESC, feature"
    return (
        inputs.join(gains, ["run_id", "input_no"], "left")
        .selectExpr(
            "run_id",
            "feature",
            f"coalesce(try_divide(shares, {n_trees}), 0D) AS importance",
            "coalesce(n_splits, 0) AS n_splits",
        )
        .selectExpr("*", f"row_number() OVER ({importance_window}) AS place")
    )


def compute_top_contributions(
    records: DataFrame, forest: Forest, top_n: int = 3
) -> DataFrame:
    """Return each user's ``top_n`` features by contribution to churn probability, breaking ties by name.

    Each split on a decision path attributes the change in node value to its feature (Saabas, 2014).
    """
    entries = f"""transform(slice(walk, 2, {len(forest.features)}), (contribution, input_no) -> struct(
        -{round_to_nine_decimals("contribution")} AS rank,
        {feature_name_expr(forest.features)} AS feature,
        inputs[input_no] AS feature_value,
        contribution AS contribution))"""
    return (
        records.select(
            "user_id", *named_columns(inputs=to_double_array(forest.features))
        )
        .withColumn("walk", forest.contributions("inputs"))
        .selectExpr(
            "*",
            f"posexplode_outer(slice(sort_array({entries}), 1, {top_n})) AS (position, entry)",
        )
        .selectExpr(
            "user_id",
            "position + 1 AS place",
            "entry.feature",
            "entry.feature_value",
            "entry.contribution",
            "walk[0] AS churn_prob",
        )
    )


def compute_ablation_impact(records: DataFrame, forest: Forest) -> DataFrame:
    """Measure the probability change and the number of flipped predictions when each feature is set to 0."""
    n_features = len(forest.features)
    effects = forest.substitution_effects(
        to_double_array(forest.features), f"array_repeat(0D, {n_features})"
    )
    threshold = literal(SERVING_THRESHOLD)
    return (
        records.select(effects.alias("walk"))
        .selectExpr(
            "walk[0] AS before",
            f"posexplode(slice(walk, 2, {n_features})) AS (input_no, change)",
        )
        .groupBy("input_no")
        .agg(
            *named_columns(
                mean_change="avg(change)",
                mean_abs_change="avg(abs(change))",
                max_abs_change="max(abs(change))",
                flips_to_churn=f"count_if(before <= {threshold} AND before + change > {threshold})",
                flips_to_stay=f"count_if(before > {threshold} AND before + change <= {threshold})",
            )
        )
        .select(*named_columns(feature=feature_name_expr(forest.features)), "*")
        .drop("input_no")
    )


def compute_permutation_importance(
    records: DataFrame, forest: Forest, n_repeats: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute the mean drop in ROC-AUC when each feature is permuted across all users.

    Users are put into ``n_repeats + 1`` random orders. In each repeat, a user in the first order takes
    substitute values from the user at the same position in another order.
    """
    permutations = materialize(
        with_shuffled_positions(
            records.selectExpr(
                "user_id",
                "churn",
                f"{to_double_array(forest.features)} AS own",
                f"explode(sequence(0, {n_repeats})) AS shuffle",
            ),
            ["shuffle"],
            "user_id",
            seed,
        ).drop("user_id", "group_size")
    )
    users = permutations.filter("shuffle = 0").drop("shuffle")
    substitutes = permutations.filter("shuffle > 0").selectExpr(
        "shuffle", "position", "own AS borrowed"
    )
    # walk[0] is the unpermuted probability, so it is only needed from one repeat.
    scores = (
        users.join(substitutes, "position")
        .select(
            "shuffle",
            "churn",
            forest.substitution_effects("own", "borrowed").alias("walk"),
        )
        .selectExpr(
            "shuffle",
            "churn",
            "walk[0] AS before",
            "posexplode_outer(walk) AS (entry, change)",
        )
        .filter("entry > 0 OR shuffle = 1")
        .withColumn(
            "churn_prob",
            F.expr(round_to_nine_decimals("(before + if(entry = 0, 0D, change))")),
        )
    )
    return (
        roc_auc(scores, ["entry", "shuffle"])
        .selectExpr("*", "max(if(entry = 0, roc_auc, NULL)) OVER () AS base_auc")
        .filter("entry > 0")
        .groupBy(
            *named_columns(feature=feature_name_expr(forest.features, "entry - 1")),
            "base_auc",
        )
        .agg(*named_columns(auc_drop="avg(base_auc - roc_auc)"))
    )
