"""Tests that tasks return histograms in a lossless sparse format that omits empty bins."""

import pickle

import numpy as np
import pytest

from scoreframe.learning import forests
from scoreframe.learning.binning import FeatureBins, bin_features


@pytest.mark.parametrize("most_drawn", [0, 255, 256, 65_536])
def test_histogram_packing_is_lossless(most_drawn):
    counts = np.minimum(
        [[0, 1, 2, 0, most_drawn], [0, 0, 0, 0, 0], [3, 0, 0, 1, 4]], most_drawn
    )
    gradient = counts * [0.5, 0, -0.25, 0.125, -0.5]
    hessian = counts / 8
    count_scale = 2.0**17
    packed = forests._pack_histograms(
        gradient + 1j * (hessian + counts * count_scale), count_scale
    )
    np.testing.assert_array_equal(
        forests._unpack_histograms(packed),
        np.stack([gradient, hessian, counts], axis=1),
    )


def test_empty_bins_add_little_to_serialized_size(spark):
    num_features = 100
    num_bins = 32
    num_rows = 40
    num_trees = 8
    offsets = np.arange(num_features + 1) * num_bins
    feature_bins = FeatureBins(
        np.tile([*range(num_bins - 1), np.inf], num_features), offsets, offsets[:-1]
    )
    inputs = (
        np.random.default_rng(0)
        .integers(3, size=(num_rows, num_features))
        .astype(np.float32)
    )
    raw_block = {
        "inputs": inputs,
        "label": np.arange(num_rows) % 2,
        "copies": np.ones(num_rows, np.int64),
        "held_out": False,
    }
    blocks_rdd = spark.sparkContext.parallelize(
        [raw_block | {"ticket": np.arange(num_rows, dtype=np.uint64)}], 1
    )
    block = bin_features(blocks_rdd, feature_bins).first() | {
        "log_odds": np.zeros(num_rows)
    }
    histograms = list(
        forests._build_root_histograms(
            feature_bins, forests._make_rng_and_salts(num_trees, 0)[1], 1.0, [block]
        )
    )
    assert len(pickle.dumps(histograms)) < 2 * num_trees * num_features * num_bins
