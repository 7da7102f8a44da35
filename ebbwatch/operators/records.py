"""Reshaping, validation and per-user deduplication of feature records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import all_finite, to_double_array, finite_or_null
from ebbwatch.functions.sql import literal, literal_list, named_columns
from ebbwatch.functions.text import is_blank, strip_whitespace
from ebbwatch.runtime import materialize
from ebbwatch.schema import BASELINE_BATCH_ID, FEATURES, get_feature_names

IS_LABELLED = "(churn IS NOT NULL AND churn IN (0, 1))"


def _exceeds_expr(left: str, right: str) -> str:
    return f"{finite_or_null(left)} > {finite_or_null(right)}"


# Row-level validation rules. Each predicate is true on a violation; comparisons skip non-finite values.
RECORD_VALIDATION_RULES = {
    "missing_key": is_blank("user_id"),
    "missing_value": f"NOT {all_finite(FEATURES)}",
    "negative_value": f"least({', '.join(map(finite_or_null, FEATURES))}) < 0",
    "share_above_one": f"{_exceeds_expr('error_rate', '1')} OR {_exceeds_expr('paid_ratio', '1')}",
    "window_order": (
        f"{_exceeds_expr('events_last_7d', 'events_last_30d')}"
        f" OR {_exceeds_expr('events_last_30d', 'total_events')}"
    ),
    "bad_label": f"NOT {IS_LABELLED}",
}
VALIDATION_RULE_NAMES = (*RECORD_VALIDATION_RULES, "repeated_key")


def feature_name_expr(
    features: Sequence[str] = FEATURES, index_expr: str = "input_no"
) -> str:
    """Return a SQL expression that maps a feature index to its name. Shuffles use the index, as it is smaller."""
    return f"array({literal_list(features)})[{index_expr}]"


def unpivot_features(
    records: DataFrame,
    keep_columns: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Unpivot to one row per record and feature, with ``keep_columns``, ``input_no`` and a double ``value``."""
    return records.selectExpr(
        *keep_columns, f"posexplode({to_double_array(features)}) AS (input_no, value)"
    )


def value_counts(
    records: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per group, feature and distinct value, with its frequency in ``n``."""
    values = unpivot_features(records, keys, features)
    return values.groupBy(*keys, "input_no", "value").agg(*named_columns(n="count(*)"))


def _is_usable_expr(records: DataFrame) -> str:
    return f"{IS_LABELLED} AND {all_finite(get_feature_names(records.columns))}"


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Keep records usable for training or evaluation: all features are finite and the label is 0 or 1."""
    return records.filter(_is_usable_expr(records))


def union_batches(baseline: DataFrame, batches: DataFrame) -> DataFrame:
    """Union the baseline, as batch 0, with the other batches. Users are not deduplicated across batches."""
    columns = ["user_id", *get_feature_names(baseline.columns), "churn"]
    baseline_batch = baseline.selectExpr(
        f"{literal(BASELINE_BATCH_ID)} AS batch_id", *columns
    )
    return baseline_batch.union(batches.selectExpr("batch_id", *columns))


def get_batch_ids(batches: DataFrame) -> list[int]:
    """Return the distinct batch IDs in ascending order."""
    return sorted(
        row.batch_id for row in batches.select("batch_id").distinct().collect()
    )


def with_rule_violations(batches: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules that each record violates.

    Duplicate keys are aggregated and joined back, since a window would put all rows for a key in one
    task. Spark broadcasts the materialized duplicates if they are small, and otherwise splits skewed keys.
    """
    keyed = batches.withColumn("_key", F.expr(strip_whitespace("user_id")))
    duplicate_keys = materialize(
        keyed.filter("_key != ''")
        .groupBy("batch_id", "_key")
        .agg(*named_columns(_is_repeated="count(*) > 1"))
        .filter("_is_repeated")
    )
    conditions = {**RECORD_VALIDATION_RULES, "repeated_key": "_is_repeated"}
    violation_exprs = ", ".join(
        f"if({conditions[rule]}, '{rule}', NULL)" for rule in VALIDATION_RULE_NAMES
    )
    return keyed.join(duplicate_keys, ["batch_id", "_key"], "left").selectExpr(
        *batches.columns, f"array_compact(array({violation_exprs})) AS broken_rules"
    )


def summarize_rule_violations(
    batches: DataFrame, invalid_records: DataFrame
) -> DataFrame:
    """Return the batch size and the number of violations in ``invalid_records`` for each batch and rule."""
    batch_sizes = batches.groupBy("batch_id").agg(*named_columns(n_rows="count(*)"))
    violation_counts = (
        invalid_records.selectExpr("batch_id", "explode(broken_rules) AS rule")
        .groupBy("batch_id", "rule")
        .agg(*named_columns(bad_rows="count(*)"))
    )
    batch_rule_pairs = batch_sizes.selectExpr(
        "batch_id",
        f"explode(array({literal_list(VALIDATION_RULE_NAMES)})) AS rule",
        "n_rows",
    )
    return batch_rule_pairs.join(violation_counts, ["batch_id", "rule"], "left").fillna(
        0, "bad_rows"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each user's record from their latest batch, with their minimum ``first_batch_id``.

    Ties within a batch are broken by taking the greatest record, comparing the features in order and
    then the label. This makes merging records order-independent and idempotent.
    """
    latest_record_expr = f"max(struct(batch_id, {', '.join(FEATURES)}, churn))"
    users = records.groupBy("user_id").agg(
        *named_columns(newest=latest_record_expr, first="min(first_batch_id)")
    )
    return users.selectExpr(
        "user_id",
        "newest.batch_id",
        "first AS first_batch_id",
        *(f"newest.{name}" for name in (*FEATURES, "churn")),
    )


def count_users_per_label(records: DataFrame) -> dict[int | None, int]:
    """Count usable records per label. Unusable records are counted under ``None``."""
    return dict(
        records.groupBy(F.expr(f"if({_is_usable_expr(records)}, churn, NULL)"))
        .count()
        .collect()
    )
