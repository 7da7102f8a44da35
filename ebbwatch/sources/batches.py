"""Readers for feature tables and batches stored at separate paths, in Parquet or CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.numbers import parse_double_allow_non_finite, to_binary_label
from ebbwatch.functions.sql import literal, named_columns
from ebbwatch.runtime import map_concurrently, materialize, create_small_dataframe
from ebbwatch.schema import to_ddl, get_feature_names
from ebbwatch.sources import storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


def read_features(
    spark: SparkSession,
    path: str,
    features: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read ``user_id``, the features and ``churn`` from Parquet, or from CSV if the path ends in .csv.

    Columns are resolved by name, and the key may be named ``userId``. ``features`` defaults to the table's
    feature columns; requested features that are missing are null. Infinities and NaN are preserved.

    CSV files are split across tasks at line breaks, so a field with an embedded newline raises an error.
    ``multi_line`` supports such fields, but each file is then read by a single task.
    """
    is_csv = str(path).rstrip("/").endswith(".csv")
    if is_csv:
        df = spark.read.csv(str(path), multiLine=multi_line, **_CSV_OPTIONS)
    else:
        df = spark.read.parquet(str(path), mergeSchema=True)
    if "user_id" not in df.columns:
        df = df.withColumnRenamed("userId", "user_id")
    source_columns = df.columns
    features = features or get_feature_names(source_columns)
    if not set(features) & set(source_columns):
        raise ValueError(f"{path} holds none of the features")

    def cast_to_double(name: str) -> str:
        if name not in source_columns:
            return "double(NULL)"
        return parse_double_allow_non_finite(name) if is_csv else f"double({name})"

    user_id_expr = "string(user_id)" if "user_id" in source_columns else "string(NULL)"
    feature_exprs = {name: cast_to_double(name) for name in features}
    typed_cols = named_columns(
        user_id=user_id_expr,
        **feature_exprs,
        churn=to_binary_label(cast_to_double("churn")),
    )
    if not is_csv:
        return df.select(*typed_cols)
    # Materialize so the CSV is parsed only once, since training and monitoring make many passes. Hash all
    # columns to prevent pruning: Spark validates a record's field count only if every column is read.
    return materialize(
        df.select(*typed_cols, *named_columns(_all_cells="hash(*) = 0"))
    ).drop("_all_cells")


def read_batches(
    spark: SparkSession,
    batch_paths: Mapping[int, str],
    features: Sequence[str],
    multi_line: bool = False,
) -> DataFrame:
    """Read and union the available batches, tagging each with its ``batch_id``.

    A batch whose path does not exist is skipped. One that exists but cannot be read raises an error.
    """

    def read_batch(batch_id: int) -> DataFrame:
        df = read_features(spark, batch_paths[batch_id], features, multi_line)
        return df.selectExpr(f"{literal(batch_id)} AS batch_id", "*")

    available_ids = [
        batch_id
        for batch_id, path in batch_paths.items()
        if storage.exists(spark, path)
    ]
    if not available_ids:
        feature_ddl = to_ddl(dict.fromkeys(features, "double"))
        return create_small_dataframe(
            spark, [], f"batch_id bigint, user_id string, {feature_ddl}, churn int"
        )
    return reduce(DataFrame.union, map_concurrently(spark, read_batch, available_ids))
