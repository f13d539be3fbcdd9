"""Feature binning: packs examples into compact blocks of bin indices, which training scans thousands of times.

A block is a dict of arrays with one element per row: ``ticket`` (a hash of the key), ``label``, ``copies`` (the
sample weight) and the features. A block contains either only validation (``held_out``) rows or only training rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle the functions used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_SENTINEL = -3.4e38
"""Sentinel for missing values, far below any real feature value."""

_BLOCK_ROWS = 32_768
_QUANTILES_PER_BIN = 32


class FeatureBins(NamedTuple):
    """The bins of all features, concatenated. Each bin is one histogram cell.

    Attributes:
        upper: Inclusive upper bound of each bin. The last bound of each feature is infinity.
        starts: Offset of each feature's first bin, followed by the total number of bins.
        common: Global index of each feature's most frequent bin.
    """

    upper: np.ndarray
    starts: np.ndarray
    common: np.ndarray


def as_blocks(rows: DataFrame) -> RDD:
    """Convert rows of ``held_out, ticket, label, copies, inputs`` to blocks, preserving the partitioning."""
    dtypes = {
        "ticket": np.uint64,
        "label": np.int8,
        "copies": np.int64,
        "inputs": np.float32,
    }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out_flags = batch["held_out"].to_numpy(zero_copy_only=False)
            for held_out in np.unique(held_out_flags).tolist():
                subset = batch.filter(held_out_flags == held_out)
                columns = {
                    name: subset[name].flatten() if name == "inputs" else subset[name]
                    for name in dtypes
                }
                packed = {
                    name: [columns[name].to_numpy().astype(dtype).tobytes()]
                    for name, dtype in dtypes.items()
                }
                yield pa.RecordBatch.from_pydict({"held_out": [held_out], **packed})

    def unpack(row: Row) -> dict:
        block = {
            name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        }
        return block | {
            "inputs": block["inputs"].reshape(len(block["label"]), -1),
            "held_out": row["held_out"],
        }

    return rows.mapInArrow(
        pack, ", ".join(["held_out boolean", *(f"{name} binary" for name in dtypes)])
    ).rdd.map(unpack)


def fit_bins(blocks: RDD, max_bins: int) -> FeatureBins:
    """Compute approximately equal-frequency bins for each feature from per-partition quantiles of the training rows."""

    def summarize_partition(partition: Iterator[dict]) -> Iterator[tuple]:
        train_blocks = [block for block in partition if not block["held_out"]]
        if train_blocks:
            weights = np.concatenate([block["copies"] for block in train_blocks])
            for feature in range(train_blocks[0]["inputs"].shape[1]):
                values = np.concatenate(
                    [block["inputs"][:, feature] for block in train_blocks]
                )
                yield feature, _compress_quantiles(
                    *_sum_weights_by_value(values, weights),
                    max_bins * _QUANTILES_PER_BIN,
                )

    def compute_bins(summaries: Iterable[tuple]) -> tuple[np.ndarray, int]:
        values, weights = _sum_weights_by_value(*map(np.concatenate, zip(*summaries)))
        boundaries = _find_bin_boundaries(values, weights, max_bins)
        bounds = np.append(
            (values[boundaries].astype(np.float64) + values[boundaries + 1]) / 2, np.inf
        )
        return bounds, np.add.reduceat(weights, np.append(0, boundaries + 1)).argmax()

    bins_by_feature = (
        blocks.mapPartitions(summarize_partition)
        .groupByKey(blocks.getNumPartitions(), int)
        .mapValues(compute_bins)
        .collectAsMap()
    )
    if not bins_by_feature:
        raise ValueError("A fit needs at least one training row and one feature.")
    upper_bounds, most_frequent_bins = zip(
        *(bins_by_feature[feature] for feature in range(len(bins_by_feature)))
    )
    offsets = np.cumsum([0, *map(len, upper_bounds)])
    return FeatureBins(
        np.concatenate(upper_bounds), offsets, offsets[:-1] + most_frequent_bins
    )


def bin_features(blocks: RDD, feature_bins: FeatureBins) -> RDD:
    """Replace the inputs with ``bins``, a feature-by-row matrix of bin indices, and merge into a few large blocks.

    Training rows also get ``cells``, the histogram cells they contribute to: first a totals cell, indexed after
    all bins, then each bin that is not its feature's most frequent. Rows are sorted by ``width``, the number of
    these cells, and padded with most frequent bins, so the histogram sums for those bins are not meaningful.
    """
    upper_bounds = np.split(feature_bins.upper, feature_bins.starts[1:-1])
    cell_count = feature_bins.starts[-1]
    bin_dtype = np.min_scalar_type(max(map(len, upper_bounds)))
    cell_dtype = np.min_scalar_type(cell_count + 1)

    def bin_block(block: dict) -> dict:
        bins = np.empty(block["inputs"].shape, bin_dtype)
        for feature, bounds in enumerate(upper_bounds):
            bins[:, feature] = np.searchsorted(bounds, block["inputs"][:, feature])
        binned = {"bins": bins, "label": block["label"], "copies": block["copies"]}
        if not block["held_out"]:
            is_most_frequent = bins == feature_bins.common - feature_bins.starts[:-1]
            cells = np.take_along_axis(
                bins + feature_bins.starts[:-1],
                np.argsort(is_most_frequent, kind="stable"),
                axis=1,
            )
            binned["cells"] = np.insert(cells.astype(cell_dtype), 0, cell_count, axis=1)
            binned["width"], binned["ticket"] = (
                1 + (~is_most_frequent).sum(axis=1, dtype=cell_dtype),
                block["ticket"],
            )
        return binned

    def bin_partition(partition: Iterator[dict]) -> Iterator[dict]:
        for held_out, group in groupby(partition, lambda block: block["held_out"]):
            binned_blocks = list(map(bin_block, group))
            columns = {
                name: np.concatenate([binned.pop(name) for binned in binned_blocks])
                for name in list(binned_blocks[0])
            }
            order = (
                np.arange(len(columns["label"]))
                if held_out
                else np.argsort(columns["width"], kind="stable")
            )
            for row_indices in np.array_split(order, -(-len(order) // _BLOCK_ROWS)):
                block = {name: column[row_indices] for name, column in columns.items()}
                if not held_out:
                    block["cells"] = np.ascontiguousarray(
                        block["cells"][:, : block["width"][-1]]
                    )
                yield block | {
                    "bins": np.ascontiguousarray(block["bins"].T),
                    "held_out": held_out,
                }

    return blocks.mapPartitions(bin_partition)


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return unique_values, np.bincount(inverse, weights)


def _compress_quantiles(
    values: np.ndarray, weights: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = _find_bin_boundaries(values, weights, count)
    return values[np.append(boundaries, len(values) - 1)], np.add.reduceat(
        weights, np.append(0, boundaries + 1)
    )


def _find_bin_boundaries(
    values: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the sorted values to split after. A frequent value uses one bin; missing gets its own."""
    if len(values) <= count:
        return np.arange(len(values) - 1)
    if values[0] == np.float32(MISSING_SENTINEL):
        return np.append(
            0, _find_bin_boundaries(values[1:], weights[1:], count - 1) + 1
        )
    top_weights = np.sort(weights)[::-1][:count]
    candidate_bin_weights = (
        weights.sum() - np.cumsum(top_weights) + top_weights
    ) / np.arange(count, 0, -1)
    bin_weight = candidate_bin_weights[(top_weights <= candidate_bin_weights).argmax()]
    capped_weights = np.minimum(weights, bin_weight)
    return np.flatnonzero(
        np.diff((np.cumsum(capped_weights) - capped_weights / 2) // bin_weight)
    )
