"""A random forest stored as two tables: input features with their scaling parameters, and tree nodes.

In each tree, node 1 is the root and node n has children 2n and 2n + 1. A record goes left if its
standardised input is at most the node's split threshold, ``cut``. A node's value is the churn class's
fraction of its training weight, and the predicted probability is the mean value of the leaves reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.functions.sql import literal
from ebbwatch.models.trees import TreeArrays
from ebbwatch.operators.preparation import Scaler
from ebbwatch.runtime import run_concurrently, map_concurrently
from ebbwatch.schema import TABLE_SCHEMAS

NODE_COLUMNS = [
    "tree_no",
    "node_no",
    "is_leaf",
    "input_no",
    "cut",
    "weight_stay",
    "weight_churn",
]

# Forests are collected and shipped to executors in groups of whole trees with about this many nodes,
# at 32 bytes per node. The number of groups depends on the forest's hyperparameters, not on the data.
GROUP_NODES = 2**21

# Records times trees per traversal, sized so that the working arrays fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 2**15


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest with its scaler and feature order. ``run_id`` is the model version once stored."""

    scaler: Scaler
    nodes: pd.DataFrame
    run_id: int | None = None

    @classmethod
    def load(
        cls, inputs: DataFrame, nodes: DataFrame, run_id: int | None = None
    ) -> Forest:
        """Load one run from the two model tables, defaulting to the live model (the highest ``run_id``)."""
        if run_id is None:
            run_id = nodes.selectExpr("max(run_id)").first()[0]
            if run_id is None:
                raise LookupError("there is no stored model")
        run_filter = f"run_id = {literal(run_id)}"
        input_rows, nodes_pdf = run_concurrently(
            nodes.sparkSession,
            inputs.where(run_filter).collect,
            lambda: fetch_nodes(nodes.where(run_filter).select(*NODE_COLUMNS)),
        )
        if nodes_pdf.empty:
            raise LookupError(f"there is no model {run_id}")
        input_indices = {
            input_no: i
            for i, input_no in enumerate(sorted(row.input_no for row in input_rows))
        }
        return cls(
            Scaler.from_rows(input_rows),
            nodes_pdf.replace({"input_no": input_indices}),
            run_id,
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature names, in order."""
        return self.scaler.features

    def to_tables(
        self, spark: SparkSession, run_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the inputs and nodes DataFrames for ``run_id``, in the schema that ``load`` reads."""
        inputs = self.scaler.to_table(spark).selectExpr(
            f"{literal(run_id)} AS run_id", "*"
        )
        nodes = self.nodes.assign(run_id=run_id)[["run_id", *NODE_COLUMNS]]
        table = pa.Table.from_pandas(nodes, preserve_index=False)
        return inputs, spark.createDataFrame(table, TABLE_SCHEMAS["forest_nodes"])

    def cut_back(self, depth: int) -> Forest:
        """Return a copy pruned to ``depth``, equivalent to training the same trees with that maximum depth."""
        pruned = self.nodes[self.nodes.node_no < 2 ** (depth + 1)]
        is_leaf = pruned.is_leaf | (pruned.node_no >= 2**depth)
        nodes = pruned.assign(
            is_leaf=is_leaf,
            input_no=pruned.input_no.mask(is_leaf, -1),
            cut=pruned.cut.mask(is_leaf, 0),
        )
        return replace(self, nodes=nodes, run_id=None)

    def probability(self, values: str | None = None) -> Column:
        """Return each row's churn probability, or null if any of its inputs is null.

        ``values`` is a SQL array expression of the raw inputs. It defaults to the feature columns, with
        NaN and infinite values treated as null.
        """
        values = values or f"array({', '.join(map(finite_or_null, self.features))})"
        return self._apply(TreeArrays.probability, values)[0]

    def contributions(self, values: str) -> Column:
        """Return an array of each row's probability followed by the contribution of every feature."""
        return self._apply(TreeArrays.contributions, values)

    def substitution_effects(self, values: str, substitutes: str) -> Column:
        """Return an array of each row's probability followed by its change under each raw substitute value."""
        return self._apply(TreeArrays.substitution_effects, values, substitutes)

    @cached_property
    def tree_groups(self) -> list[TreeArrays]:
        """The trees as arrays for traversal on executors, in groups of about ``GROUP_NODES`` nodes."""
        ranges = _batch_by_node_count(self.nodes.tree_no.value_counts().to_dict())
        return [
            _build_trees(self.nodes[self.nodes.tree_no.between(*tree_range)])
            for tree_range in ranges
        ]

    def _apply(self, traverse: Callable[..., np.ndarray], *array_exprs: str) -> Column:
        """Run ``traverse`` per tree group. Each result is a mean over trees, so groups are weighted by tree count."""
        means = np.array(self.scaler.means)
        scales = np.array(self.scaler.scales)
        n_trees = self.nodes.tree_no.nunique()

        def score_group(trees: TreeArrays) -> Column:
            def apply(*batch: pa.Array) -> pa.Array:
                matrices = [standardized(column, means, scales) for column in batch]
                return _traverse_batch(
                    traverse, trees, len(trees.roots) / n_trees, matrices, batch[0]
                )

            return F.arrow_udf(apply, "array<double>")(*map(F.expr, array_exprs))

        group_results = map(score_group, self.tree_groups)
        return reduce(
            lambda acc, result: F.zip_with(acc, result, lambda a, b: a + b),
            group_results,
        )


def _batch_by_node_count(sizes: Mapping[int, int]) -> list[tuple[int, int]]:
    """Split tree or run ids into inclusive ranges of about ``GROUP_NODES`` nodes, given their node counts."""
    node_counts = pd.Series(sizes).sort_index()
    groups = node_counts.groupby((node_counts.cumsum() - 1) // GROUP_NODES)
    return [(int(group.index[0]), int(group.index[-1])) for _, group in groups]


def fetch_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect one run's nodes to the driver. Most forests fit in one group and need a single query."""
    table = nodes.limit(GROUP_NODES + 1).toArrow()
    if len(table) > GROUP_NODES:
        ranges = _batch_by_node_count(dict(nodes.groupBy("tree_no").count().collect()))
        table = pa.concat_tables(
            nodes.where(nodes.tree_no.between(*tree_range)).toArrow()
            for tree_range in ranges
        )
    return table.to_pandas()


def _build_trees(nodes: pd.DataFrame) -> TreeArrays:
    nodes = nodes.sort_values(["tree_no", "node_no"])
    node_no = nodes.node_no.to_numpy(np.int64)
    is_leaf = nodes.is_leaf.to_numpy()
    tree_offset = nodes.tree_no.to_numpy(np.int64) << 32
    left_child = np.searchsorted(tree_offset + node_no, tree_offset + 2 * node_no)
    return TreeArrays(
        roots=np.flatnonzero(node_no == 1),
        depth=int(node_no.max()).bit_length() - 1,
        input_no=np.where(is_leaf, 0, nodes.input_no).astype(np.intp),
        cut=np.where(is_leaf, np.inf, nodes.cut),
        left=np.where(is_leaf, np.arange(len(nodes)), left_child),
        value=(
            nodes.weight_churn / (nodes.weight_stay + nodes.weight_churn)
        ).to_numpy(),
    )


def standardized(
    rows: pa.ListArray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise raw input arrays into a matrix. NaN maps to infinity, as both go right at every split."""
    with np.errstate(all="ignore"):
        scaled = (
            rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
            - means
        ) / scales
    return np.where(np.isnan(scaled), np.inf, scaled)


def _traverse_batch(
    traverse: Callable[..., np.ndarray],
    trees: TreeArrays,
    share: float,
    matrices: list[np.ndarray],
    rows: pa.Array,
) -> pa.ListArray:
    """Return each row's traversal result weighted by ``share``, or null for rows that contain a null."""
    if not len(rows):
        return pa.array([], pa.list_(pa.float64()))
    chunk_size = max(1, _TRAVERSAL_BATCH_SIZE // len(trees.roots))
    chunks = (
        [matrix[start : start + chunk_size] for matrix in matrices]
        for start in range(0, len(rows), chunk_size)
    )
    results = share * np.concatenate([traverse(trees, *chunk) for chunk in chunks])
    has_null = (
        rows.flatten()
        .is_null()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
        .any(axis=1)
    )
    offsets = np.arange(0, results.size + 1, results.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, results.ravel(), mask=pa.array(has_null))


def iter_forest_batches(inputs: DataFrame, nodes: DataFrame) -> Iterator[list[Forest]]:
    """Yield all stored forests, oldest first, in batches of about ``GROUP_NODES`` nodes."""
    node_counts = dict(nodes.groupBy("run_id").count().collect())
    for first, last in _batch_by_node_count(node_counts):
        run_ids = sorted(run_id for run_id in node_counts if first <= run_id <= last)
        yield map_concurrently(
            nodes.sparkSession, partial(Forest.load, inputs, nodes), run_ids
        )
