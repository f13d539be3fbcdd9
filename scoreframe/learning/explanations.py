"""Per-feature contributions to a model's score.

A node's expected value is the mean log-odds contribution of its leaves, weighted by their training row counts.
Each split on a row's decision path attributes the change in expected value to the split feature. The contributions
plus the baseline (the sum of the roots' expected values) add up exactly to the row's log-odds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from scoreframe.learning.trees import (
    Trees,
    compute_max_depth,
    predict_leaf_indices,
    slice_trees,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Explainer(NamedTuple):
    """Computes feature contributions from trees that store each node's expected value."""

    trees: Trees

    @classmethod
    def of(
        cls, nodes_df: DataFrame, leaf_counts_df: DataFrame, learning_rate: float
    ) -> Explainer:
        """Build an explainer by collecting the node and leaf count tables. The round limit bounds their size."""
        table = nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        node, left, right, feature, threshold, value = (
            table[name].to_numpy()
            for name in ("node", "left", "right", "feature", "threshold", "value")
        )
        flat_index = np.arange(len(table))
        is_leaf = left < 0
        left, right = (
            np.where(is_leaf, flat_index, flat_index - node + child)
            for child in (left, right)
        )
        roots = flat_index[node == 0]
        leaves = flat_index[is_leaf]

        tree, leaf, count = (
            column.to_numpy()
            for column in leaf_counts_df.select("tree", "leaf", "row_count").toArrow()
        )
        row_counts = np.zeros(len(table))
        expected_value = learning_rate * value
        row_counts[leaves[np.searchsorted(leaves, roots[tree]) + leaf]] = count
        for split in flat_index[~is_leaf][::-1]:
            children = [left[split], right[split]]
            row_counts[split] = row_counts[children].sum()
            expected_value[split] = (
                row_counts[children] @ expected_value[children] / row_counts[split]
            )
        children = np.column_stack([left, right])
        return cls(
            Trees(
                compute_max_depth(roots, children),
                roots,
                children,
                np.maximum(feature, 0),
                threshold,
                expected_value,
            )
        )

    @property
    def baseline(self) -> float:
        """The expected log-odds before any feature contribution is added."""
        return float(self.trees.value[self.trees.roots].sum())

    def explain(self, model_input: Column, tie_order: Sequence[int]) -> Column:
        """Return a struct of two arrays in feature order: ``contribution`` and the 1-based ``reason_rank``.

        The largest contribution ranks first. Ties are broken by the order of the feature indices in ``tie_order``.
        """
        tie_indices = np.array(tie_order)

        def explain_batch(inputs: pa.Array) -> pa.Array:
            contributions = self._contributions(
                inputs.flatten().to_numpy().reshape(len(inputs), len(tie_indices))
            )
            ranks = (
                np.argsort(
                    tie_indices[
                        np.argsort(-contributions[:, tie_indices], kind="stable")
                    ]
                ).astype(np.int32)
                + 1
            )
            offsets = np.arange(len(inputs) + 1, dtype=np.int32) * len(tie_indices)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.ravel())
                for values in (contributions, ranks)
            ]
            return pa.StructArray.from_arrays(
                list_arrays, ["contribution", "reason_rank"]
            )

        return arrow_udf(
            explain_batch, "contribution array<double>, reason_rank array<int>"
        )(model_input)

    def _contributions(self, inputs: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(inputs))
        contributions = np.zeros(inputs.size)
        for tree_index, leaves in enumerate(predict_leaf_indices(self.trees, inputs)):
            leaves = leaves.astype(np.intp)
            for feature, contribution in _iter_path_contributions(
                slice_trees(self.trees, tree_index, 1)[0]
            ):
                np.add.at(
                    contributions,
                    (feature * len(row_indices)).take(leaves) + row_indices,
                    contribution.take(leaves),
                )
        return contributions.reshape(inputs.shape[::-1]).T


def _iter_path_contributions(tree: Trees) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each level, the split feature and its contribution along the path to each leaf."""
    targets = np.arange(len(tree.value))
    current = np.zeros_like(targets)
    for _ in range(tree.depth):
        left, right = tree.children[current].T
        child = np.where(targets < right, left, right)
        yield tree.feature[current].astype(np.intp), tree.value[child] - tree.value[
            current
        ]
        current = child
