"""Regression trees stored as flat arrays, with persistence in MLlib's gradient-boosted tree format.

A node takes 40 bytes in this layout, so even ten thousand trees are cheap to keep in memory and send to tasks.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of (row, tree) pairs traversed at once, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_384

# Comparing a whole column per split is faster than per-row traversal, except with few rows or deep trees.
_MIN_COMPARED_ROWS = 3_000
_MAX_COMPARISON_DEPTH = 7

_TREES_PER_FILE = 2_000

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Trees(NamedTuple):
    """The nodes of several trees, stored tree by tree in preorder. No tree is deeper than ``depth``.

    Rows above a threshold go to the right child, and both children of a leaf point to the leaf itself.
    """

    depth: int
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.children[:, 0] == self.children[:, 1]


def leaves_by_tree(trees: Trees, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each tree, the node index of every row's leaf, relative to the tree's root.

    ``columns`` holds the feature values with shape (feature, row).
    """
    if columns.shape[1] >= _MIN_COMPARED_ROWS and trees.depth <= _MAX_COMPARISON_DEPTH:
        return _find_leaves_by_comparison(trees, columns)
    return _find_leaves_by_traversal(trees, columns)


def sum_leaf_values(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values in tree order, so identical rows get bit-identical sums."""
    sums = np.zeros(len(rows))
    for root, leaves in zip(trees.roots, predict_leaf_indices(trees, rows)):
        sums += trees.value[root:].take(leaves)
    return sums


def predict_leaf_indices(trees: Trees, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Apply :func:`leaves_by_tree` to model inputs. Thresholds are rounded down to the input dtype, preserving splits."""
    nearest = trees.threshold.astype(rows.dtype)
    threshold = np.where(
        nearest > trees.threshold,
        np.nextafter(nearest, rows.dtype.type(-np.inf)),
        nearest,
    )
    return leaves_by_tree(
        trees._replace(threshold=threshold), np.ascontiguousarray(rows.T)
    )


def compute_max_depth(roots: np.ndarray, children: np.ndarray) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    depth, level = 0, children[roots]
    while len(level := children[level[level[:, 0] != level[:, 1]].ravel()]):
        depth += 1
    return depth


def concat_forests(forests: Sequence[Trees]) -> Trees:
    """Concatenate the trees of all forests, in order."""
    offsets = np.cumsum([0, *(len(forest.value) for forest in forests)])
    shifted = (
        forest._replace(roots=forest.roots + offset, children=forest.children + offset)
        for forest, offset in zip(forests, offsets)
    )
    depths, *columns = zip(*shifted)
    return Trees(max(depths), *map(np.concatenate, columns))


def slice_trees(trees: Trees, first_tree: int, count: int) -> tuple[Trees, slice]:
    """Return ``count`` trees starting at ``first_tree``, and the slice of their nodes in the original arrays."""
    first_node = trees.roots[first_tree]
    end_tree = first_tree + count
    node_slice = slice(
        first_node, trees.roots[end_tree] if end_tree < len(trees.roots) else None
    )
    columns = (
        trees.children[node_slice] - first_node,
        trees.feature[node_slice],
        trees.threshold[node_slice],
        trees.value[node_slice],
    )
    return (
        Trees(trees.depth, trees.roots[first_tree:end_tree] - first_node, *columns),
        node_slice,
    )


def build_leaf_counts_table(
    spark: SparkSession, trees: Trees, row_counts: np.ndarray
) -> DataFrame:
    """Convert per-node counts to a ``tree, leaf, row_count`` DataFrame. Leaves are numbered in preorder from 0."""

    def iter_leaf_records(
        tree_no: int, tree: Trees, counts: np.ndarray
    ) -> Iterator[tuple]:
        return (
            (tree_no, leaf, int(count))
            for leaf, count in enumerate(counts[tree.is_leaf])
        )

    return _trees_to_dataframe(
        spark,
        trees,
        row_counts,
        iter_leaf_records,
        "tree int, leaf int, row_count bigint",
    )


def write_trees(
    spark: SparkSession, path: str, trees: Trees, figures: np.ndarray, header: Mapping
) -> None:
    """Write the trees to a new directory that MLlib can load as a ``GBTClassificationModel``.

    ``figures`` holds each node's weight, sample count and gain, and ``header`` the model's ``uid``, ``numFeatures``
    and ``paramMap``. Node impurity (variance) is not used in training and is written as 0.
    """
    num_trees = len(trees.roots)
    common_metadata = {
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }
    model_metadata = {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel",
        "numTrees": num_trees,
        **header,
    }
    tree_metadata = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "uid": "dtr",
        "paramMap": {},
    }
    spark.range(1, numPartitions=1).select(
        lit(json.dumps(common_metadata | model_metadata))
    ).write.text(f"{path}/metadata")
    spark.range(num_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(json.dumps(common_metadata | tree_metadata)).alias("metadata"),
        # MLlib's tree predictions sum to half the log-odds.
        lit(header["paramMap"]["stepSize"] / 2).alias("weights"),
    ).write.parquet(f"{path}/treesMetadata")
    _trees_to_dataframe(
        spark, trees, figures, _iter_node_records, _NODE_SCHEMA
    ).write.parquet(f"{path}/data")


def read_trees(spark: SparkSession, path: str) -> tuple[Trees, np.ndarray, dict]:
    """Collect the trees, node statistics and header saved by :func:`write_trees`. The round limit bounds their size."""
    header = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    table = (
        read_tree_nodes(spark, path)
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    flat_index = np.arange(len(table))
    is_leaf = nodes["left"] < 0
    child_indices = [
        np.where(is_leaf, flat_index, flat_index - nodes["node"] + nodes[side])
        for side in ("left", "right")
    ]
    roots = flat_index[nodes["node"] == 0]
    children = np.column_stack(child_indices)
    feature = np.maximum(nodes["feature"], 0).astype(np.intp)
    trees = Trees(
        compute_max_depth(roots, children),
        roots,
        children,
        feature,
        nodes["threshold"],
        nodes["value"],
    )
    return (
        trees,
        np.column_stack([nodes["weight"], nodes["drawn"], nodes["gain"]]),
        header,
    )


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as ``tree, node, value, weight, drawn``, plus ``feature, threshold, left, right, gain``.

    The latter columns describe the split. Nodes are numbered in preorder from 0, and a leaf's children are -1.
    """
    return (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.prediction AS value",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.gain AS gain",
            "get(nodeData.impurityStats, 0) AS weight",
            "nodeData.rawCount AS drawn",
        )
    )


def _find_leaves_by_comparison(
    trees: Trees, columns: np.ndarray
) -> Iterator[np.ndarray]:
    for index in range(len(trees.roots)):
        tree, _ = slice_trees(trees, index, 1)
        # For each node, the leaf every row would reach from it. Children follow their parent, so iterate in reverse.
        leaves_by_node = list(np.arange(len(tree.value), dtype=np.uint8))
        splits = np.flatnonzero(~tree.is_leaf)[::-1]
        for node, (left, right) in zip(splits.tolist(), tree.children[splits].tolist()):
            leaves = leaves_by_node[node] = (
                columns[tree.feature[node]] > tree.threshold[node]
            ).view(np.uint8)
            leaves *= leaves_by_node[right] - leaves_by_node[left]
            leaves += leaves_by_node[left]
            leaves_by_node[left] = leaves_by_node[right] = None
        yield np.broadcast_to(leaves_by_node[0], columns.shape[1])


def _find_leaves_by_traversal(
    trees: Trees, columns: np.ndarray
) -> Iterator[np.ndarray]:
    values = columns.ravel()
    children = trees.children.ravel()
    rows = np.arange(columns.shape[1])
    feature_offsets = trees.feature.astype(np.intp) * len(rows)
    trees_per_batch = _TRAVERSAL_BATCH_SIZE // (len(rows) + 1) + 1
    for start in range(0, len(trees.roots), trees_per_batch):
        current = roots = trees.roots[start : start + trees_per_batch, None]
        for _ in range(trees.depth):
            current = children.take(
                2 * current
                + (
                    values.take(feature_offsets.take(current) + rows)
                    > trees.threshold.take(current)
                )
            )
        yield from np.broadcast_to(current - roots, (len(roots), len(rows)))


def _trees_to_dataframe(
    spark: SparkSession,
    trees: Trees,
    figures: np.ndarray,
    records: Callable,
    schema: str,
) -> DataFrame:
    """Expand trees into rows on the executors, so the driver only holds the compact arrays."""

    def expand_chunk(chunk: tuple[int, Trees, np.ndarray]) -> Iterator[tuple]:
        start, chunk_trees, chunk_stats = chunk
        for index in range(len(chunk_trees.roots)):
            tree, node_slice = slice_trees(chunk_trees, index, 1)
            yield from records(start + index, tree, chunk_stats[node_slice])

    tree_slices = {
        start: slice_trees(trees, start, _TREES_PER_FILE)
        for start in range(0, len(trees.roots), _TREES_PER_FILE)
    }
    chunks = [
        (start, chunk_trees, figures[node_slice])
        for start, (chunk_trees, node_slice) in tree_slices.items()
    ]
    rows_rdd = spark.sparkContext.parallelize(chunks, len(chunks)).flatMap(expand_chunk)
    return spark.createDataFrame(rows_rdd, schema, verifySchema=False)


def _iter_node_records(
    tree_no: int, tree: Trees, figures: np.ndarray
) -> Iterator[tuple]:
    columns = (
        column.tolist()
        for column in (tree.children, tree.feature, tree.threshold, tree.value, figures)
    )
    for node, (
        (left, right),
        feature,
        threshold,
        value,
        (weight, sample_count, gain),
    ) in enumerate(zip(*columns)):
        split = (
            (-1.0, -1, -1, (-1, [], -1))
            if left == right
            else (gain, left, right, (feature, [threshold], -1))
        )
        yield tree_no, (
            node,
            value,
            0.0,
            [weight, weight * value, weight * value**2],
            int(sample_count),
            *split,
        )
