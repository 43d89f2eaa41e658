"""Exact Shapley values of boosted trees on the log-odds scale (Lundberg et al., 2018), computed over DataFrames.

An absent feature follows both branches of a split, weighted by their training cover. A tree's expected output is
then the sum over its leaves of the leaf value times one factor per feature on the path: a 0/1 indicator of the path
condition if the feature is present, otherwise the fraction of cover that satisfies it. The Shapley value of such a
product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.

Input DataFrames must already have the model's ``INPUTS`` column, so categorical values are encoded only once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.models.boosting import BoostedModel
from tallyworks.models.preparation import INPUTS
from tallyworks.operators.ranking import first_rows

_CELLS_PER_BATCH = 2_000_000
_EXPLANATION_SCHEMA = """
    position int, feature string, feature_value double, contribution double, other_contribution double"""


class PathCondition(NamedTuple):
    """A path's constraint on one feature, ``low < value <= high``, and the fraction of cover that satisfies it."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's log-odds and its path conditions, keyed by feature index."""

    value: float
    path: dict[int, PathCondition]


def iter_tree_leaves(
    nodes: Mapping[int, Row],
    node_id: int = 0,
    path: dict[int, PathCondition] | None = None,
) -> Iterator[Leaf]:
    """Yield the leaves of the subtree rooted at ``node_id``."""
    node, path = nodes[node_id], path or {}
    if node.left < 0:
        yield Leaf(node.log_odds, path)
        return
    low, high, share = path.get(node.input, PathCondition())
    for child, *bounds in (node.left, low, min(high, node.threshold)), (
        node.right,
        max(low, node.threshold),
        high,
    ):
        condition = PathCondition(*bounds, share * nodes[child].cover / node.cover)
        yield from iter_tree_leaves(nodes, child, {**path, node.input: condition})


def extract_model_leaves(spark: SparkSession, model: BoostedModel) -> list[Leaf]:
    """Collect all leaves to the driver. Their number is bounded by tree count and depth, not by data size."""
    trees = defaultdict(dict)
    for node in model.nodes(spark).collect():
        trees[node.tree][node.id] = node
    return [
        leaf for tree_id in sorted(trees) for leaf in iter_tree_leaves(trees[tree_id])
    ]


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the expected log-odds when all features are absent."""
    return sum(
        leaf.value * math.prod(condition.share for condition in leaf.path.values())
        for leaf in leaves
    )


def compute_shapley_values(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Compute the Shapley value of each feature for each row."""
    columns = np.ascontiguousarray(np.nan_to_num(rows).T)
    totals = np.zeros(columns.shape)
    for value, path in leaves:
        if not path:
            continue
        satisfied = np.array(
            [
                (columns[i] > low) & (columns[i] <= high)
                for i, (low, high, _) in path.items()
            ]
        )
        cover_fractions = np.array([[condition.share] for condition in path.values()])
        if 2 ** len(path) < len(rows):
            # There are fewer combinations of condition outcomes than rows, so precompute them in a lookup table.
            bits = 1 << np.arange(len(path), dtype=np.int32)[:, None]
            lookup_table = value * _unit_leaf_contributions(
                np.arange(2 ** len(path)) & bits > 0, cover_fractions
            )
            contributions = lookup_table.take((satisfied * bits).sum(axis=0), axis=1)
        else:
            contributions = value * _unit_leaf_contributions(satisfied, cover_fractions)
        for i, contribution in zip(path, contributions, strict=True):
            totals[i] += contribution
    return totals.T


class Explainer(NamedTuple):
    """A model's leaves, reindexed to the features that can be reported, whose number is bounded by tree size.

    These are the features used by any tree, plus the first unused ones by name to pad rankings with zeros.
    Features are sorted by name, and the leaves refer to them by position in ``names``.
    """

    inputs: np.ndarray
    names: pa.Array
    leaves: list[Leaf]

    @classmethod
    def of(cls, spark: SparkSession, model: BoostedModel, top_n: int) -> Explainer:
        leaves = extract_model_leaves(spark, model)
        used_inputs = {index for leaf in leaves for index in leaf.path}
        is_used = F.array_contains(
            F.lit(np.array(sorted(used_inputs), np.int32)), F.col("input")
        )
        selected_inputs = (
            model.preparation.input_names()
            .orderBy(~is_used, "name")
            .take(len(used_inputs) + top_n)
        )
        inputs, names = zip(
            *sorted(selected_inputs, key=lambda row: row.name), strict=True
        )
        positions = {index: position for position, index in enumerate(inputs)}
        leaves = [
            Leaf(
                value,
                {positions[index]: condition for index, condition in path.items()},
            )
            for value, path in leaves
        ]
        return cls(np.array(inputs), pa.array(names), leaves)

    def explain(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of rows with their dense feature values and Shapley contributions."""
        sort_order = np.argsort(self.inputs)
        step = max(1, _CELLS_PER_BATCH // len(self.inputs))
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            index_lists, value_lists = chunk[INPUTS].flatten()
            indices = index_lists.flatten().to_numpy()
            row_idx = np.repeat(np.arange(len(chunk)), index_lists.value_lengths())
            col_idx = sort_order.take(
                np.searchsorted(self.inputs, indices, sorter=sort_order), mode="clip"
            )
            is_selected = self.inputs[col_idx] == indices
            values = np.zeros((len(chunk), len(self.inputs)))
            values[row_idx[is_selected], col_idx[is_selected]] = (
                value_lists.flatten().to_numpy()[is_selected]
            )
            yield chunk, values, compute_shapley_values(self.leaves, values)


def explain_rows(
    model: BoostedModel,
    prepared_df: DataFrame,
    keep_cols: Sequence[str],
    top_n: int = 12,
    rank_condition: Column | None = None,
    always_include: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``top_n`` features by absolute ``contribution`` with their ``position``, breaking ties by name.

    If ``rank_condition`` is given, only matching rows are ranked. Features in ``always_include``, a ranking from
    :func:`global_importance`, are reported for every row, with a null position unless they rank in its ``top_n``.
    ``base_value``, the reported contributions and ``other_contribution`` sum to the row's log-odds.
    """
    explainer = Explainer.of(
        prepared_df.sparkSession, model, max(top_n, len(always_include))
    )
    is_required = np.isin(explainer.names.to_pylist(), always_include)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, values, contributions in explainer.explain(batches):
            ranks = (
                np.argsort(-np.abs(contributions), axis=1, kind="stable").argsort(
                    axis=1
                )
                + 1
            )
            is_top = (ranks <= top_n) & chunk["_ranked"].to_numpy(zero_copy_only=False)[
                :, None
            ]
            row_idx, col_idx = selected = np.nonzero(is_top | is_required)
            explanation = {
                "position": pa.array(
                    ranks[selected], pa.int32(), mask=~is_top[selected]
                ),
                "feature": explainer.names.take(col_idx),
                "feature_value": values[selected],
                "contribution": contributions[selected],
                "other_contribution": contributions.sum(
                    axis=1, where=~(is_top | is_required)
                )[row_idx],
            }
            yield pa.record_batch(
                {name: chunk[name].take(row_idx) for name in keep_cols} | explanation
            )

    is_ranked = F.lit(True) if rank_condition is None else rank_condition
    input_df = prepared_df.select(*keep_cols, INPUTS, is_ranked.alias("_ranked"))
    schema = StructType(
        [
            *prepared_df.select(*keep_cols).schema,
            *StructType.fromDDL(_EXPLANATION_SCHEMA),
        ]
    ).toNullable()
    return input_df.mapInArrow(explain_batches, schema).withColumn(
        "base_value", F.lit(base_value(explainer.leaves))
    )


def global_importance(
    model: BoostedModel, prepared_df: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` features by :func:`mean_contributions` with their ``position``, breaking ties by name."""
    return first_rows(
        mean_contributions(model, prepared_df, top_n),
        [-F.col("mean_abs_contribution"), "feature"],
        top_n,
    )


def mean_contributions(
    model: BoostedModel, prepared_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the mean absolute contribution and row count for each ``feature`` that could rank in the ``top_n``."""
    explainer = Explainer.of(prepared_df.sparkSession, model, top_n)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, contributions in explainer.explain(batches):
            sums = np.abs(contributions).sum(axis=0)
            yield pa.record_batch(
                {
                    "feature": explainer.names,
                    "total": sums,
                    "rows": [len(chunk)] * len(sums),
                }
            )

    return (
        prepared_df.select(INPUTS)
        .mapInArrow(sum_batches, "feature string, total double, rows bigint")
        .groupBy("feature")
        .agg(
            (F.sum("total") / F.sum("rows")).alias("mean_abs_contribution"),
            F.sum("rows").alias("rows"),
        )
    )


def _unit_leaf_contributions(
    satisfied: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Return Shapley values for a leaf of value 1, per condition (row) and example (column) of ``satisfied``."""
    points, weights = np.polynomial.legendre.leggauss((len(satisfied) + 1) // 2)
    inclusion_prob = (points[:, None, None] + 1) / 2
    factors = inclusion_prob * satisfied + (1 - inclusion_prob) * cover_fractions
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (satisfied - cover_fractions) * np.tensordot(
        weights / 2, leave_one_out_products, axes=1
    )
