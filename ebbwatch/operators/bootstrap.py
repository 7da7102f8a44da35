"""Bootstrap confidence intervals for the ROC-AUC.

Uses the Poisson bootstrap (Chamandy et al., 2012): each resample gives every user a Poisson(1)
weight, which needs no coordination between tasks. Weights do not change the order of the scores,
so the scores are ranked once and every resample is evaluated on that ranking, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbwatch.config import SEED
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.operators.evaluation import compute_cumulative_score_counts

# Maximum distinct scores per block. Bounds the size of the weight matrices a task holds in memory.
BLOCK_SIZE = 8192

_ORIGINAL_SAMPLE_ID = 0
_BLOCK_TOTALS_SCHEMA = (
    "run_id bigint, block bigint, resample bigint, pos double, neg double, wins double"
)


def _compute_block_totals(block: pa.Table, n_resamples: int, seed: int) -> pa.Table:
    """Sum a block's class weights and concordant pairs for the original sample and each resample."""
    block = block.sort_by("churn_prob")
    run_id = block["run_id"][0].as_py()
    block_id = block["block"][0].as_py()
    rng = np.random.default_rng([seed, block_id])

    def sample_weights(column: str) -> np.ndarray:
        user_counts = block[column].to_numpy()
        return np.vstack(
            [user_counts, rng.poisson(user_counts, (n_resamples, len(user_counts)))]
        ).astype(float)

    pos = sample_weights("pos")
    neg = sample_weights("neg")
    return pa.table(
        {
            "run_id": np.full(n_resamples + 1, run_id),
            "block": np.full(n_resamples + 1, block_id),
            "resample": np.arange(n_resamples + 1),
            "pos": pos.sum(axis=1),
            "neg": neg.sum(axis=1),
            "wins": (pos * (neg.cumsum(axis=1) - neg / 2)).sum(axis=1),
        }
    )


def bootstrap_auc_intervals(
    scores: DataFrame,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each run's exact ROC-AUC and percentile interval, skipping single-class resamples.

    Blocks are assigned by rank and each seeds its own RNG, so the result does not depend on input
    partitioning or task retries.
    """
    block_expr = f"(pos_upto + neg_upto) DIV {block_size} AS block"
    lower_neg_expr = (
        "sum(neg) OVER (PARTITION BY run_id, resample ORDER BY block) - neg"
    )
    # Blocks are small but expensive to resample, so fix the partition count to prevent AQE coalescing.
    num_partitions = scores.sparkSession.sparkContext.defaultParallelism
    aucs = (
        compute_cumulative_score_counts(scores, ["run_id"])
        .selectExpr("run_id", block_expr, "churn_prob", "pos", "neg")
        .repartition(num_partitions, "run_id", "block")
        .groupBy("run_id", "block")
        .applyInArrow(
            lambda block: _compute_block_totals(block, n_resamples, seed),
            _BLOCK_TOTALS_SCHEMA,
        )
        .selectExpr("*", f"{lower_neg_expr} AS lower_neg")
        .groupBy("run_id", "resample")
        .agg(
            *named_columns(
                size="sum(pos + neg)",
                auc="try_divide(sum(wins + pos * lower_neg), sum(pos) * sum(neg))",
            )
        )
    )
    tail_prob = (1 - confidence) / 2
    original_filter = f"FILTER (WHERE resample = {_ORIGINAL_SAMPLE_ID})"
    resample_filter = f"FILTER (WHERE resample > {_ORIGINAL_SAMPLE_ID})"
    return aucs.groupBy("run_id").agg(
        *named_columns(
            users=f"bigint(max(size) {original_filter})",
            roc_auc=f"max(auc) {original_filter}",
            auc_low=f"percentile(auc, {literal(tail_prob)}) {resample_filter}",
            auc_high=f"percentile(auc, {literal(1 - tail_prob)}) {resample_filter}",
        )
    )
