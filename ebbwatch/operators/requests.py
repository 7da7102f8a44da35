"""Parsing and auditing of scoring requests, which are JSON objects mapping feature names to numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import json
from ebbwatch.functions.numbers import parse_double
from ebbwatch.functions.sql import literal_list, named_columns, quoted
from ebbwatch.runtime import materialize, create_small_dataframe
from ebbwatch.schema import FEATURES
from ebbwatch.sources.json_lines import explode_fields


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Remove duplicate requests. A request stored more than once has identical rows."""
    # distinct() uses a hash aggregation, whereas dropDuplicates on the ID would sort to pick a body.
    return requests.select("request_id", "body").distinct()


def decode_requests(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse ``body`` into ``valid``, ``n_defaulted`` and one column per feature, in batch or streaming mode.

    A request is valid if its body is a single JSON object in which every feature present is a
    finite number, quoted or unquoted. Omitted features are returned as null and counted in
    ``n_defaulted``. Unknown fields are ignored, and the last value is used for duplicate keys.
    """
    keep_columns = [quoted(name) for name in requests.columns if name != "body"]
    # The parser cannot distinguish null from a missing field, so replace nulls with another non-numeric value.
    json_keys = {name: name.replace("null", "true") for name in features}
    raw_fields_expr = json.parse_json_fields("replace(body, 'null', 'true')", json_keys)
    sent_count_expr = " + ".join(f"int(texts.{name} IS NOT NULL)" for name in features)
    number_exprs = ", ".join(parse_double(f"texts.{name}") for name in features)
    decoded_expr = f"struct(texts IS NOT NULL AS is_object, {sent_count_expr} AS n_sent, array({number_exprs}) AS numbers)"
    # The generator blocks predicate pushdown, so each body is parsed once regardless of downstream filters.
    parsed = requests.selectExpr(
        *keep_columns,
        f"inline_outer(transform(array({raw_fields_expr}), texts -> {decoded_expr}))",
    )
    is_valid = "is_object AND n_sent = size(array_compact(numbers))"
    return parsed.selectExpr(
        *keep_columns,
        f"{is_valid} AS valid",
        f"if({is_valid}, {len(features)} - n_sent, NULL) AS n_defaulted",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(features)),
    )


def audit_request_fields(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count how often each observed field and expected feature is present, absent, null or non-numeric."""
    field_stats = (
        explode_fields(requests, "body")
        .groupBy("field")
        .agg(
            *named_columns(
                n_sent="count(*)",
                n_null="count_if(value IS NULL)",
                n_non_numeric=f"count(value) - count({parse_double('value')})",
            )
        )
    )
    counts = materialize(field_stats)
    object_count = (
        counts.filter("field IS NULL").selectExpr("coalesce(max(n_sent), 0)").scalar()
    )
    expected_fields = create_small_dataframe(
        requests.sparkSession, [{"field": name} for name in features], "field string"
    )
    return (
        counts.filter("field IS NOT NULL")
        .join(expected_fields, "field", "full")
        .fillna(0)
        .select(
            "field",
            *named_columns(is_feature=f"field IN ({literal_list(features)})"),
            "n_sent",
            (object_count - F.col("n_sent")).alias("n_absent"),
            "n_null",
            "n_non_numeric",
        )
    )
