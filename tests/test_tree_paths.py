"""Leaf predictions match row-by-row traversal across batch sizes and tree depths."""

import numpy as np
import pytest

from scoreframe.learning.trees import (
    Trees,
    compute_max_depth,
    predict_leaf_indices,
    sum_leaf_values,
)

# Each threshold is the midpoint of two adjacent float32 values, so casting it to float32 would round to one of them.
VALUES = np.float32(1) + np.arange(6, dtype=np.float32) * np.finfo(np.float32).eps
THRESHOLDS = (VALUES[:-1].astype(np.float64) + VALUES[1:]) / 2

SHAPES = [(0, 3), (1, 3), (50, 0), (50, 5), (3_500, 0), (3_500, 7), (3_500, 9)]


def generate_trees_and_rows(row_count, depth):
    rng, nodes = np.random.default_rng(depth), []

    def add_subtree(levels, leaf_prob):
        node_index = len(nodes)
        nodes.append(
            [
                (node_index, node_index),
                rng.integers(4),
                rng.choice(THRESHOLDS),
                rng.normal(),
            ]
        )
        if levels and rng.random() >= leaf_prob:
            nodes[node_index][0] = add_subtree(levels - 1, leaf_prob), add_subtree(
                levels - 1, leaf_prob
            )
        return node_index

    roots = np.array([add_subtree(depth, leaf_prob) for leaf_prob in (0.2, 0, 1, 0.3)])
    trees = Trees(depth, roots, *map(np.array, zip(*nodes)))
    return trees, rng.choice(VALUES, (row_count, 4))


def path_of(trees, root, row):
    path = [root]
    while trees.children[node := path[-1], 0] != node:
        path.append(
            trees.children[
                node, int(float(row[trees.feature[node]]) > trees.threshold[node])
            ]
        )
    return path


@pytest.mark.parametrize(("row_count", "depth"), SHAPES)
def test_leaf_predictions_match_row_by_row_traversal(row_count, depth):
    trees, rows = generate_trees_and_rows(row_count, depth)
    expected = [[path_of(trees, root, row)[-1] for row in rows] for root in trees.roots]
    assert [
        (root + leaves).tolist()
        for root, leaves in zip(trees.roots, predict_leaf_indices(trees, rows))
    ] == expected
    assert (
        sum_leaf_values(trees, rows).tolist()
        == sum(trees.value[leaves] for leaves in expected).tolist()
    )
    assert compute_max_depth(trees.roots, trees.children) == depth
