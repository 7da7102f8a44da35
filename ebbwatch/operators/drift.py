"""Detect distribution drift between new data and the training baseline.

The main metric is the Kolmogorov-Smirnov (KS) distance: the maximum difference between two
empirical cumulative distribution functions (CDFs), with tied values grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.config import EVALUATION_THRESHOLD, SERVING_THRESHOLD, DriftSettings
from ebbwatch.functions import kolmogorov
from ebbwatch.functions.numbers import is_finite
from ebbwatch.functions.sql import literal, literal_list, named_columns
from ebbwatch.operators.ordered import with_running_totals
from ebbwatch.operators.records import feature_name_expr, unpivot_features, value_counts
from ebbwatch.runtime import create_small_dataframe
from ebbwatch.schema import BASELINE_BATCH_ID, FEATURES, get_feature_names

IS_KS_SIGNIFICANT = f"{kolmogorov.scaled_distance('ks_d', 'n_old', 'n_new')} > {kolmogorov.CRITICAL_VALUE_5_PERCENT}D"

# Features aggregated from events are rounded to this many decimal places before comparison.
ROUNDING_DECIMALS = 6

# Absolute difference between two CDFs at a value or just below it, whichever is larger.
_CDF_GAP_EXPR = """try_divide(
    greatest(
        abs(double(old_upto) * new_total - double(new_upto) * old_total),
        abs(double(old_below) * new_total - double(new_below) * old_total)),
    double(old_total) * new_total)"""
_VALUES_PER_CHUNK = 128

PSI_BINS = 10
_MIN_BIN_SHARE = 0.0001


def compute_ks_distances(
    baseline: DataFrame,
    samples: DataFrame,
    by: Sequence[str],
    sample_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the CDF gaps between any number of samples and one baseline, per ``by`` group.

    Both inputs hold a count ``n`` per ``value``; nulls and NaN are excluded from the distributions.
    All input rows are returned, with an ``is_baseline`` flag and the sizes ``old_total`` and
    ``new_total``. A sample's maximum ``gap`` is its KS distance from the baseline.

    The maximum can only occur at or just below a sample's own values, so the baseline is ranked
    once, together with all samples, and is never replicated per sample.
    """
    counts = baseline.withColumn("is_baseline", F.lit(True)).unionByName(
        samples.withColumn("is_baseline", F.lit(False)), allowMissingColumns=True
    )
    has_value = "value IS NOT NULL AND NOT isnan(value)"
    count_exprs = {
        "old": f"if(is_baseline AND {has_value}, n, 0)",
        "new": f"if(NOT is_baseline AND {has_value}, n, 0)",
    }
    ranked = with_running_totals(
        counts, by, ["value"], count_exprs, within={"new": sample_keys}
    )
    return ranked.selectExpr("*", f"if(is_baseline, NULL, {_CDF_GAP_EXPR}) AS gap")


def build_cdf_chunks(baseline_counts: DataFrame) -> DataFrame:
    """Precompute a chunked CDF from a baseline's ``value_counts``, for reuse across incoming samples.

    Each row holds consecutive values of one feature in ``steps``, and their count offset in ``before``.
    """
    valid_counts = baseline_counts.filter("value IS NOT NULL AND NOT isnan(value)")
    return (
        with_running_totals(
            valid_counts, ["input_no"], ["value"], {"old": "n", "place": "1L"}
        )
        .groupBy(
            "input_no", *named_columns(chunk=f"place_below DIV {_VALUES_PER_CHUNK}")
        )
        .agg(
            *named_columns(
                lowest="min(value)",
                before="min(old_below)",
                old_total="max(old_total)",
                steps="collect_list(struct(value, n))",
            )
        )
    )


def compute_ks_distances_from_chunks(
    chunks: DataFrame, samples: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Return the sample rows of ``compute_ks_distances``, ranking only one baseline value per chunk."""
    chunk_boundaries = chunks.selectExpr("input_no", "lowest AS value")
    count_exprs = {
        "new": "if(value IS NULL OR isnan(value), 0, coalesce(n, 0))",
        "mark": "int(n IS NULL)",
    }
    combined = samples.unionByName(chunk_boundaries, allowMissingColumns=True)

    def baseline_count_expr(op: str) -> str:
        return f"aggregate(steps, before, (total, step) -> total + if(step.value {op} value, step.n, 0))"

    return (
        with_running_totals(
            combined, ["input_no"], ["value"], count_exprs, within={"new": sample_keys}
        )
        .filter("n IS NOT NULL")
        .withColumn("chunk", F.expr("greatest(mark_upto - 1, 0)"))
        .join(chunks, ["input_no", "chunk"], "left")
        .select(
            "*",
            *named_columns(
                old_below=baseline_count_expr("<"), old_upto=baseline_count_expr("<=")
            ),
        )
        .withColumn("gap", F.expr(_CDF_GAP_EXPR))
    )


def drift_report(
    baseline: DataFrame, batches: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Run a two-sample KS test for every baseline feature against every batch.

    ``method`` records how the p-value was computed ('exact' or 'series') or why it is null: the
    feature is 'absent' from the batch, or 'incomplete' because some of its values are missing.
    """
    features = get_feature_names(baseline.columns)
    cdf_gaps = compute_ks_distances(
        value_counts(baseline, features=features),
        value_counts(batches, ["batch_id"], features),
        by=["input_no"],
        sample_keys=["batch_id"],
    )
    method_expr = f"""CASE
        WHEN count(value) = 0 THEN 'absent'
        WHEN sum(new) < sum(n) OR max(old_total) = 0 THEN 'incomplete'
        WHEN greatest(max(old_total), sum(n)) <= {kolmogorov.EXACT_LIMIT} THEN 'exact'
        ELSE 'series'
    END"""
    ks_stats = (
        cdf_gaps.filter("NOT is_baseline")
        .groupBy("batch_id", *named_columns(feature=feature_name_expr(features)))
        .agg(
            *named_columns(
                n_old="max(old_total)",
                n_new="sum(n)",
                method=method_expr,
                ks_d="max(gap)",
            )
        )
        .withColumn("ks_d", F.expr("if(method IN ('exact', 'series'), ks_d, NULL)"))
    )
    exact_p = kolmogorov.exact_p_value(
        F.expr("if(method = 'exact', ks_d, NULL)"), F.col("n_old"), F.col("n_new")
    )
    asymptotic_p = f"if(method = 'series', {kolmogorov.asymptotic_p_value('ks_d', 'n_old', 'n_new')}, NULL)"
    return ks_stats.withColumn(
        "p", F.coalesce(exact_p, F.expr(asymptotic_p))
    ).selectExpr(
        *ks_stats.columns,
        "round(p, 6) AS p_value",
        f"(p < {literal(settings.alpha)}) IS TRUE AS drifted",
    )


def decide_retraining(
    report: DataFrame,
    expected_batches: Sequence[int],
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Label each expected batch 'retrain', 'no_retrain' or 'no_data' based on a drift report."""
    expected_df = create_small_dataframe(
        report.sparkSession,
        [{"batch_id": batch_id} for batch_id in expected_batches],
        "batch_id bigint",
    )
    decision_expr = f"""CASE
        WHEN count(feature) = 0 THEN 'no_data'
        WHEN count_if(drifted) >= {settings.feature_limit} THEN 'retrain'
        ELSE 'no_retrain'
    END"""
    return (
        report.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            *named_columns(
                n_rows="coalesce(max(n_new), 0)",
                tested_features="int(count(ks_d))",
                drifted_features="int(count_if(drifted))",
                drifted_names="array_join(sort_array(collect_list(if(drifted, feature, NULL))), ',')",
                decision=decision_expr,
            )
        )
    )


def _mean_expr(count_col: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the mean of the 'old' or 'new' values in ``compute_ks_distances`` output."""
    return f"sum(value * try_divide({count_col}, {count_col}_total)) FILTER (WHERE {condition})"


def rounded(records: DataFrame, features: Sequence[str], decimals: int) -> DataFrame:
    """Round the given feature columns half up to ``decimals`` places."""
    return records.withColumns({name: F.round(name, decimals) for name in features})


def compute_table_drift(
    old_df: DataFrame, new_df: DataFrame, decimals: int = ROUNDING_DECIMALS
) -> DataFrame:
    """Compare two feature tables with a per-feature asymptotic KS test at the 5% significance level.

    Values are rounded first so that floating-point summation error cannot break ties.
    """
    counts = (value_counts(rounded(df, FEATURES, decimals)) for df in (old_df, new_df))
    cdf_gaps = compute_ks_distances(*counts, by=["input_no"])
    return (
        cdf_gaps.groupBy(*named_columns(feature=feature_name_expr()))
        .agg(
            *named_columns(
                n_old="sum(old)",
                n_new="sum(new)",
                mean_old=_mean_expr("old"),
                mean_new=_mean_expr("new"),
                ks_d="max(gap)",
            )
        )
        .selectExpr("*", f"({IS_KS_SIGNIFICANT}) IS TRUE AS drifted")
    )


def compute_serving_skew(baseline: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare valid requests with the baseline, both with defaults applied and using only the values sent.

    A feature omitted from a request is null in ``requests`` and defaults to 0 at serving time.
    """
    request_counts = value_counts(requests).selectExpr(
        "input_no",
        "n",
        "stack(2, true, coalesce(value, 0D), false, value) AS (as_served, value)",
    )
    cdf_gaps = compute_ks_distances(
        value_counts(baseline), request_counts, ["input_no"], ["as_served"]
    )
    return cdf_gaps.groupBy(*named_columns(feature=feature_name_expr())).agg(
        *named_columns(
            n_sent="sum(if(NOT as_served, new, 0))",
            n_defaulted="sum(if(NOT as_served, n - new, 0))",
            baseline_mean=_mean_expr("old"),
            served_mean=_mean_expr("new", "as_served"),
            ks_served="max(gap) FILTER (WHERE as_served)",
            ks_sent="max(gap) FILTER (WHERE NOT as_served)",
        )
    )


def detect_daily_drift(
    baseline_chunks: DataFrame, sent_counts: DataFrame, feature_limit: int
) -> DataFrame:
    """Count the features per ``request_date`` whose sent values exceed the asymptotic 5% KS critical value.

    The inputs come from ``build_cdf_chunks`` and ``value_counts``. In the latter, a null value represents
    requests that omit the feature.
    """
    drifted_count = f"count_if({IS_KS_SIGNIFICANT})"
    return (
        compute_ks_distances_from_chunks(baseline_chunks, sent_counts, ["request_date"])
        .groupBy("request_date", "input_no")
        .agg(
            *named_columns(
                requests="sum(n)",
                n_old="max(old_total)",
                n_new="sum(new)",
                ks_d="max(gap)",
            )
        )
        .groupBy("request_date")
        .agg(
            *named_columns(
                requests="max(requests)",
                drifted_features=f"int({drifted_count})",
                max_ks_d="max(ks_d)",
                retrain=f"{drifted_count} >= {feature_limit}",
            )
        )
    )


def compute_score_drift(scores: DataFrame) -> DataFrame:
    """Summarize each batch's ``churn_prob`` (null if unscored) and its KS distance from the baseline batch."""
    counts = scores.groupBy("batch_id", *named_columns(value="churn_prob")).agg(
        *named_columns(n="count(*)")
    )
    baseline, batches = (
        counts.filter(f"batch_id {op} {BASELINE_BATCH_ID}") for op in ("=", "!=")
    )
    scored_count = "sum(old + new)"

    def share_above_expr(threshold: float) -> str:
        return (
            f"try_divide(sum(if(value > {literal(threshold)}, n, 0)), {scored_count})"
        )

    return (
        compute_ks_distances(baseline, batches, by=[], sample_keys=["batch_id"])
        .groupBy("batch_id")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                n_scored=scored_count,
                mean_prob=f"try_divide(sum(value * n), {scored_count})",
                flagged_share=share_above_expr(EVALUATION_THRESHOLD),
                predicted_share=share_above_expr(SERVING_THRESHOLD),
                ks_d="max(if(old > 0, 0D, gap))",
            )
        )
    )


def _compute_decile_edges(baseline: DataFrame) -> list[list[tuple[float, float]]]:
    """Return up to nine distinct decile edges per feature, as (value, cumulative share) pairs."""
    # The value at position ceil(k * n / 10) is the first at which floor(10 * rows / n) reaches k.
    decile, prev_decile = (
        f"least({PSI_BINS} * ({cumulative_count}) DIV rows_total, {PSI_BINS - 1})"
        for cumulative_count in ("rows_upto", "rows_upto - n")
    )
    edges_df = (
        with_running_totals(
            value_counts(baseline), ["input_no"], ["value"], {"rows": "n"}
        )
        .filter(f"{decile} > {prev_decile}")
        .selectExpr("input_no", "value", "rows_upto / rows_total AS share")
    )
    edges = [[] for _ in FEATURES]
    for input_no, value, share in sorted(edges_df.collect()):
        edges[input_no].append((value, share))
    return edges


def compute_psi(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per batch and feature, binned by baseline deciles."""
    edge_arrays, baseline_shares = [], []
    for edges in _compute_decile_edges(baseline):
        cumulative_shares = [0.0, *(share for _, share in edges), 1.0]
        edge_arrays.append(f"array({literal_list(value for value, _ in edges)})")
        baseline_shares.append(
            f"array({literal_list(upper - lower for lower, upper in pairwise(cumulative_shares))})"
        )

    bin_index = " + ".join(
        f"if(value > get(edges, {i}), 1, 0)" for i in range(PSI_BINS - 1)
    )
    bin_counts = ", ".join(f"count_if(bin = {i})" for i in range(PSI_BINS))
    expected, actual = (
        f"greatest({share}, {_MIN_BIN_SHARE}D)"
        for share in ("share", "sizes[i] / n_new")
    )
    psi_terms = f"transform(shares, (share, i) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        unpivot_features(batches, ["batch_id"])
        .selectExpr("*", f"array({', '.join(edge_arrays)})[input_no] AS edges")
        .selectExpr("*", f"if({is_finite('value')}, {bin_index}, NULL) AS bin")
        .groupBy("batch_id", "input_no")
        .agg(
            *named_columns(
                n_new="count(bin)",
                n_missing="count_if(bin IS NULL)",
                sizes=f"array({bin_counts})",
            )
        )
        .selectExpr("*", f"array({', '.join(baseline_shares)})[input_no] AS shares")
        .selectExpr(
            "batch_id",
            f"{feature_name_expr()} AS feature",
            "size(shares) AS n_bins",
            "n_new",
            "n_missing",
            f"if(n_new > 0, aggregate({psi_terms}, 0D, (total, term) -> total + term), NULL) AS psi",
        )
    )
