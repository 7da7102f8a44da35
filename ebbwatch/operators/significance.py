"""Paired significance tests for the ROC-AUC difference between runs, on the users that both scored.

Runs that score the same users have correlated errors, so a paired test detects differences that
separate confidence intervals miss. This is the test of DeLong et al. (1988), computed from ranks
instead of pairwise user comparisons (Sun and Xu, 2014).
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from ebbwatch.functions.sql import named_columns
from ebbwatch.operators.evaluation import with_cumulative_counts, count_labels_by_score
from ebbwatch.operators.ordered import TIE_SALT_BUCKETS
from ebbwatch.runtime import materialize, create_small_dataframe

# Two-sided critical value of the standard normal distribution at the 5% significance level.
_Z_CRITICAL_95 = 1.959964

_RUN_PAIR_KEYS = ["run_id", "previous_run_id"]


def _get_paired_scores(scores: DataFrame) -> DataFrame:
    """Return two rows, distinguished by ``is_new``, per user scored by both a run and the previous run."""
    valid_scores = scores.filter("churn_prob IS NOT NULL").withColumnRenamed(
        "run_id", "scored_by"
    )
    run_ids = sorted(
        row.scored_by for row in valid_scores.select("scored_by").distinct().collect()
    )
    pair_rows = [
        {"scored_by": scored_by, "run_id": run_id, "previous_run_id": previous_run_id}
        for previous_run_id, run_id in pairwise(run_ids)
        for scored_by in (previous_run_id, run_id)
    ]
    schema = "scored_by bigint, run_id bigint, previous_run_id bigint"
    return (
        valid_scores.join(
            create_small_dataframe(scores.sparkSession, pair_rows, schema), "scored_by"
        )
        .groupBy(*_RUN_PAIR_KEYS, "user_id", "churn")
        .agg(
            *named_columns(
                old="max(churn_prob) FILTER (WHERE scored_by = previous_run_id)",
                new="max(churn_prob) FILTER (WHERE scored_by = run_id)",
            )
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .selectExpr(
            *_RUN_PAIR_KEYS,
            "user_id",
            "churn",
            "stack(2, false, old, true, new) AS (is_new, churn_prob)",
        )
    )


def run_paired_auc_tests(scores: DataFrame) -> DataFrame:
    """Run a DeLong test of each scored run against the previous one, on common users with the same label.

    A user's placement value is the fraction of the opposite class ranked correctly relative to that user.
    Its mean is the ROC-AUC, and the variance of its difference between runs gives the standard error.
    """
    paired = materialize(
        _get_paired_scores(scores).selectExpr(
            "*", f"pmod(hash(user_id), {TIE_SALT_BUCKETS}) AS salt"
        )
    )
    run_keys = [*_RUN_PAIR_KEYS, "is_new"]
    placements = with_cumulative_counts(
        count_labels_by_score(paired, [*run_keys, "salt"]), run_keys
    ).selectExpr(
        *run_keys,
        "salt",
        "churn_prob",
        "try_divide(neg_below + neg_upto, 2 * neg_total) AS if_churned",
        "1 - try_divide(pos_below + pos_upto, 2 * pos_total) AS if_retained",
    )
    placement = "max(if(churn = 1, if_churned, if_retained))"
    variance = " + ".join(
        f"try_divide(var_samp(new - old) FILTER (WHERE churn = {label}), count_if(churn = {label}))"
        for label in (0, 1)
    )
    return (
        paired.join(placements, [*run_keys, "salt", "churn_prob"])
        .groupBy(*_RUN_PAIR_KEYS, "user_id", "churn")
        .agg(
            *named_columns(
                old=f"{placement} FILTER (WHERE NOT is_new)",
                new=f"{placement} FILTER (WHERE is_new)",
            )
        )
        .groupBy(*_RUN_PAIR_KEYS)
        .agg(
            *named_columns(
                users="count(*)",
                old_auc="avg(old)",
                new_auc="avg(new)",
                std_error=f"sqrt({variance})",
            )
        )
        .selectExpr(
            "*",
            f"(abs(new_auc - old_auc) > {_Z_CRITICAL_95}D * std_error) IS TRUE AS significant",
        )
    )
