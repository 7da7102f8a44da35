"""Score requests, feature batches and users from an event log with a saved forest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import EVALUATION_THRESHOLD, SERVING_THRESHOLD, PageNames
from ebbwatch.functions.numbers import (
    to_double_array,
    finite_or_null,
    round_to_nine_decimals,
)
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.functions.time import DAY_MS
from ebbwatch.models.forest import Forest
from ebbwatch.operators.features import IS_PAID, compute_features_at_snapshots
from ebbwatch.operators.requests import decode_requests
from ebbwatch.runtime import materialize

EXCEEDS_SERVING_THRESHOLD = f"churn_prob > {literal(SERVING_THRESHOLD)}"
EXCEEDS_EVALUATION_THRESHOLD = f"churn_prob > {literal(EVALUATION_THRESHOLD)}"

# At a probability of exactly 0.5, the predicted class is 0 but the verdict is 'churned'.
VERDICT_EXPR = f"""CASE
    WHEN churn_prob < {literal(SERVING_THRESHOLD)} THEN 'retained'
    WHEN churn_prob IS NOT NULL THEN 'churned'
END"""

RESULT_COLUMNS = ("valid", "n_defaulted", "churn_prob", "churn_pred", "verdict")


def with_rounded_scores(
    df: DataFrame, forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``churn_prob`` rounded to nine decimals, the precision used for ranking."""
    scored_df = df.select(*keep_cols, forest.probability().alias("churn_prob"))
    return scored_df.selectExpr(
        *keep_cols, f"{round_to_nine_decimals('churn_prob')} AS churn_prob"
    )


def score_with_models(
    df: DataFrame,
    forests: Mapping[int | str, Forest],
    model_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compute rounded scores for several forests in one pass, identifying each in ``model_col``."""
    prob_cols = [
        forest.probability().alias(f"_prob_{i}")
        for i, forest in enumerate(forests.values())
    ]
    stack_args = ", ".join(
        f"{literal(name)}, {round_to_nine_decimals(f'_prob_{i}')}"
        for i, name in enumerate(forests)
    )
    stack_expr = f"stack({len(forests)}, {stack_args}) AS ({model_col}, churn_prob)"
    return df.select(*keep_cols, *prob_cols).selectExpr(*keep_cols, stack_expr)


def request_probabilities(requests_df: DataFrame, forest: Forest) -> DataFrame:
    """Score batch or streaming requests, replacing ``body`` with ``valid``, ``n_defaulted`` and ``churn_prob``.

    Missing features default to 0. Invalid requests are kept with a null probability.
    """
    keep_cols = [name for name in requests_df.columns if name != "body"]
    feature_exprs = ", ".join(
        f"if(valid, coalesce({name}, 0D), NULL)" for name in forest.features
    )
    return decode_requests(requests_df, forest.features).select(
        *keep_cols,
        "valid",
        "n_defaulted",
        forest.probability(f"array({feature_exprs})").alias("churn_prob"),
    )


def with_response_columns(scored_df: DataFrame) -> DataFrame:
    """Add the predicted class, verdict, churn percentage and JSON response."""
    return scored_df.selectExpr(
        "*", f"int({EXCEEDS_SERVING_THRESHOLD}) AS churn_pred"
    ).select(
        "*",
        *named_columns(
            verdict=VERDICT_EXPR,
            churn_pct="CAST(100 * churn_prob AS decimal(5, 2))",
            response="if(valid, to_json(struct(churn_pred, churn_prob)), NULL)",
        ),
    )


def score_batches(batches_df: DataFrame, forest: Forest) -> DataFrame:
    """Score feature records. A feature that is null for an entire batch is treated as missing and set to 0.

    Records with any other null or non-finite value are kept with a null score.
    """
    all_null_exprs = ", ".join(f"count({name}) = 0" for name in forest.features)
    # Materialize so Spark knows this side's size and can broadcast it when small, avoiding a shuffle.
    missing_features_df = materialize(
        batches_df.groupBy("batch_id")
        .agg(*named_columns(is_absent=f"array({all_null_exprs})"))
        .selectExpr("*", "size(array_remove(is_absent, false)) AS n_defaulted")
    )
    feature_exprs = ", ".join(
        f"if(is_absent[{i}], 0D, {finite_or_null(name)})"
        for i, name in enumerate(forest.features)
    )
    probability = forest.probability(f"array({feature_exprs})").alias("churn_prob")
    return (
        batches_df.join(missing_features_df, "batch_id")
        .select("batch_id", "user_id", "n_defaulted", probability)
        .selectExpr("*", f"int({EXCEEDS_SERVING_THRESHOLD}) AS churn_pred")
    )


def with_risk_scores(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Add churn probability, predicted class and early-warning flag to event-derived features."""
    scored_df = features_df.withColumn(
        "churn_prob", forest.probability(to_double_array(forest.features))
    )
    return scored_df.select(
        "*",
        *named_columns(
            churn_pred=f"int({EXCEEDS_SERVING_THRESHOLD})",
            flagged=EXCEEDS_EVALUATION_THRESHOLD,
        ),
    )


def score_users(
    events_df: DataFrame,
    snapshot_ts: int,
    forest: Forest,
    pages: PageNames = PageNames(),
) -> DataFrame:
    """Return each user's features as of the snapshot, with probability, class and early-warning flag."""
    return with_risk_scores(
        compute_features_at_snapshots(events_df, [snapshot_ts], pages), forest
    )


def get_top_at_risk_paid_users(
    events_df: DataFrame,
    snapshot_ts: int,
    forest: Forest,
    top_n: int = 100,
    active_within_days: int = 30,
    pages: PageNames = PageNames(),
) -> DataFrame:
    """Return the ``top_n`` highest-risk users among those recently active and last seen on the paid tier."""
    cutoff_ts = literal(snapshot_ts - active_within_days * DAY_MS)
    eligibility_expr = (
        f"max(ts) >= {cutoff_ts} AND max(ts) = max(ts) FILTER (WHERE {IS_PAID})"
    )
    output_cols = ["churn_prob", "days_since_last_activity", "events_last_30d"]
    rounded_prob = round_to_nine_decimals("churn_prob")
    return (
        compute_features_at_snapshots(
            events_df, [snapshot_ts], pages, extra={"qualifies": eligibility_expr}
        )
        .filter("qualifies")
        .withColumn("churn_prob", forest.probability(to_double_array(forest.features)))
        .select("user_id", *output_cols)
        .orderBy(F.expr(rounded_prob).desc(), "user_id")
        .limit(top_n)
        .selectExpr(
            "user_id",
            f"row_number() OVER (ORDER BY {rounded_prob} DESC, user_id) AS place",
            *output_cols,
        )
    )


def compute_risk_migration(
    events_df: DataFrame,
    from_ts: int,
    to_ts: int,
    forest: Forest,
    pages: PageNames = PageNames(),
) -> DataFrame:
    """Count user transitions between risk bands from one snapshot to a later one.

    The evaluation and serving thresholds separate the 'low', 'flagged' and 'high' bands. Users with
    no history at the earlier snapshot start in the 'new' band.
    """
    band_index = f"CASE WHEN {EXCEEDS_SERVING_THRESHOLD} THEN 3 WHEN {EXCEEDS_EVALUATION_THRESHOLD} THEN 2 ELSE 1 END"
    band_names = "array('new', 'low', 'flagged', 'high')"
    from_filter, to_filter = (
        f"FILTER (WHERE snapshot_ts = {literal(snapshot_ts)})"
        for snapshot_ts in (from_ts, to_ts)
    )
    return (
        compute_features_at_snapshots(events_df, [from_ts, to_ts], pages)
        .withColumn("churn_prob", forest.probability(to_double_array(forest.features)))
        .groupBy("user_id")
        .agg(
            *named_columns(
                from_band=f"{band_names}[coalesce(max({band_index}) {from_filter}, 0)]",
                to_band=f"{band_names}[max({band_index}) {to_filter}]",
                is_paid="max(is_paid)",
                change=f"max(churn_prob) {to_filter} - max(churn_prob) {from_filter}",
            )
        )
        .groupBy("from_band", "to_band")
        .agg(
            *named_columns(
                users="count(*)",
                ever_paid_users="sum(is_paid)",
                mean_change="avg(change)",
            )
        )
    )
