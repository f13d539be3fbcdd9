"""Tests that building a large forest's root histograms jointly gives the same trees as building them per tree."""

import math

import numpy as np
import pytest

from scoreframe.learning import binning, forests
from scoreframe.learning.binning import MISSING_SENTINEL, bin_features, fit_bins
from scoreframe.learning.boosting import BoostingSettings


def make_scored_blocks(spark, num_rows):
    """Return a single-partition RDD with continuous, partly missing, sparse and constant features, and its bins."""
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(num_rows, 4)).astype(np.float32)
    (
        inputs[rng.random(num_rows) < 0.3, 1],
        inputs[rng.random(num_rows) < 0.7, 2],
        inputs[:, 3],
    ) = (MISSING_SENTINEL, 0, 1)
    label = (
        rng.normal(size=num_rows) < inputs[:, 0] + inputs[:, 2] + (inputs[:, 1] < 0)
    ).astype(np.int8)
    sampling_keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    weights = rng.integers(1, 4, num_rows)
    raw_block = {
        "inputs": inputs,
        "label": label,
        "copies": weights,
        "ticket": sampling_keys,
        "held_out": False,
    }
    blocks = spark.sparkContext.parallelize([raw_block], 1)
    bins = fit_bins(blocks, 32)
    return (
        bin_features(blocks, bins).map(
            lambda block: block | {"log_odds": block["bins"][0] / 4 - 5}
        ),
        bins,
    )


@pytest.mark.parametrize(("size", "row_share"), [(25, 1.0), (40, 0.6)])
def test_joint_and_per_tree_root_histograms_give_identical_forests(
    spark, monkeypatch, size, row_share
):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 5_000)
    args = (
        *make_scored_blocks(spark, 12_000),
        BoostingSettings(max_depth=2, row_share=row_share),
        size,
        7,
    )
    joint_forest, joint_stats = forests.grow_forest(*args)
    monkeypatch.setattr(forests, "_MIN_JOINT_ROWS", math.inf)
    per_tree_forest, per_tree_stats = forests.grow_forest(*args)
    np.testing.assert_equal(
        (*joint_forest, joint_stats), (*per_tree_forest, per_tree_stats)
    )
    assert not joint_forest.is_leaf[joint_forest.roots].any()


def test_large_forest_builds_root_histograms_without_per_tree_passes(
    spark, monkeypatch
):
    blocks, bins = make_scored_blocks(spark, 12_000)
    monkeypatch.setattr(
        forests,
        "leaves_by_tree",
        lambda *args: pytest.fail("The rows were read tree by tree."),
    )
    _, salts = forests._make_rng_and_salts(25, 0)
    assert [
        first_tree
        for first_tree, _ in forests._build_root_histograms(
            bins, salts, 1.0, blocks.collect()
        )
    ] == [0, 8, 16, 24]
