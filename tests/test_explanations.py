"""Tests for feature contributions along each row's decision paths."""

from itertools import pairwise

import numpy as np
import pytest

from scoreframe.learning.explanations import Explainer
from tests.test_tree_paths import SHAPES, path_of, generate_trees_and_rows


@pytest.mark.parametrize(("row_count", "depth"), SHAPES)
def test_leaf_lookup_matches_sum_of_per_split_contributions(row_count, depth):
    trees, rows = generate_trees_and_rows(row_count, depth)
    expected = np.zeros(rows.shape)
    for row, contributions in zip(rows, expected):
        for root in trees.roots:
            for parent, child in pairwise(path_of(trees, root, row)):
                contributions[trees.feature[parent]] += (
                    trees.value[child] - trees.value[parent]
                )
    assert Explainer(trees)._contributions(rows).tolist() == expected.tolist()
