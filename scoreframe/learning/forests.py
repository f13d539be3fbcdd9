"""Histogram-based forest training on binned blocks, with one Spark job per level for all trees.

Each task sums the gradient, Hessian and sample count per node and bin. Spark merges these histograms, and splits
are chosen from the result, whose size is independent of the row count. The larger child of each split and each
feature's most frequent bin are skipped, because both can be derived by subtraction from a total.
Root histograms are built in the job that adds the previous forest to the scores. All roots cover the same rows
and differ only in their bootstrap counts, so each bin's rows are read once for all of them.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, cloudpickle

from scoreframe.learning.binning import FeatureBins
from scoreframe.learning.trees import Trees, leaves_by_tree

if TYPE_CHECKING:
    from scoreframe.learning.boosting import BoostingSettings

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_UNMERGED_TASKS = 4
"""Above this task count, histograms are merged in a shuffle before being collected to the driver."""

# Floor on the Hessian, which bounds the Newton step for confidently predicted rows.
_MIN_HESSIAN = 0.01

# Gradients and Hessians are rounded to multiples of this, so histogram sums don't depend on summation order.
_QUANTIZATION_STEP = 2.0**-20

# A smaller reduction in the variance of the Newton step is just rounding noise.
_MIN_GAIN = 1e-10

# Below these tree and row counts, iterating over every bin is slower than building each root histogram separately.
_MIN_BATCHED_ROOTS = 20
_MIN_JOINT_ROWS = 10_000

# A task allocates far fewer objects than this, while a worker's loaded modules hold more.
_GC_FREEZE_THRESHOLD = 20_000

# Just under glibc's maximum dynamic mmap threshold, which controls how much freed memory the allocator retains.
_REUSABLE_BUFFER_BYTES = 31 << 20

_NODES_PER_BATCH = 8
_VISITS_PER_BATCH = 288
_SAMPLING_BITS = 16

HistogramChunks = Iterable[tuple[int, np.ndarray]]
"""Batches of histograms with shape (node, statistic, bin), keyed by the index of the batch's first node."""

_PackedHistograms = Iterable[tuple[int, tuple | np.ndarray]]
"""Histogram chunks in the sparse format that tasks emit, with empty bins omitted."""

# Reserved keys for the totals emitted alongside the histogram chunks.
_TRAINING_TOTALS, _HELD_OUT_TOTALS = -1, -2


@dataclass
class _Node:
    gradient: float = 0.0
    curvature: float = 0.0
    drawn: float = 0.0
    gain: float = 0.0
    feature: int = 0
    last_bin: int = 0
    children: tuple[_Node, ...] = ()
    place: int = 0


def grow_forest(
    blocks: RDD,
    ranges: FeatureBins,
    settings: BoostingSettings,
    size: int,
    seed: int,
    root_histograms: HistogramChunks | None = None,
) -> tuple[Trees, np.ndarray]:
    """Fit ``size`` trees to the Newton step of the log loss at the ``log_odds`` of persisted blocks.

    Pass ``root_histograms`` from :func:`compute_totals_and_root_histograms` to skip the first pass.
    Returns the trees, whose thresholds are bin indices, and each node's Hessian sum, sample count and gain.
    """
    _enable_memory_reuse()
    rng, salts = _make_rng_and_salts(size, seed)
    roots = [_Node() for _ in range(size)]
    histogram_args = (ranges, salts, settings.row_share)
    # Each entry is (node to aggregate, its sibling, their parent's cumulative histogram).
    pending = [(root, None, None) for root in roots]
    chunks = root_histograms or _merge_histograms(
        blocks.mapPartitions(partial(_build_root_histograms, *histogram_args))
    )
    for depth in range(max(settings.max_depth, 1)):
        if depth:
            trees, _ = _flatten_trees(roots, depth)
            node_indices = np.array([node.place for node, _, _ in pending])
            chunks = _merge_histograms(
                blocks.mapPartitions(
                    partial(
                        _build_node_histograms, trees, node_indices, *histogram_args
                    )
                )
            )
        level, pending = pending, []
        for start, histograms in chunks:
            nodes, siblings, parents = zip(*level[start : start + len(histograms)])
            nodes, parents = (nodes + siblings, parents) if depth else (nodes, ())
            cumulative = _cumulative_histograms(histograms, parents, ranges)
            _find_best_splits(nodes, cumulative, ranges, settings, rng)
            if depth + 1 < settings.max_depth:
                pending += [
                    (
                        *sorted(node.children, key=lambda child: child.drawn),
                        cumulative[:, index],
                    )
                    for index, node in enumerate(nodes)
                    if any(_can_split(child, settings) for child in node.children)
                ]
        if not pending:
            break
    return _flatten_trees(roots, depth + 1)


def advanced(forest: Trees, learning_rate: float, block: dict) -> dict:
    """Add a forest's predictions to a block's ``log_odds``, recording per-tree ``losses`` and training ``leaf_rows``."""
    _freeze_gc()
    _enable_memory_reuse()
    signs = 1.0 - 2 * block["label"]
    weights = block["copies"].astype(np.float64)
    leaf_value_sums = np.zeros(len(signs))
    losses = []
    leaf_counts = np.zeros(len(forest.value))
    for root, leaves in zip(forest.roots, leaves_by_tree(forest, block["bins"])):
        leaves = leaves.astype(np.intp)
        leaf_value_sums += forest.value[root:].take(leaves)
        log_odds = block["log_odds"] + learning_rate * leaf_value_sums
        neg_margin = log_odds * signs
        losses.append(
            (
                (np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin))))
                * weights
            ).sum()
        )
        if not block["held_out"]:
            leaf_counts[root:] += np.bincount(leaves, weights, len(leaf_counts) - root)
    return block | {
        "log_odds": log_odds,
        "losses": np.array(losses),
        "leaf_rows": leaf_counts,
    }


def compute_totals_and_root_histograms(
    blocks: RDD, ranges: FeatureBins, row_share: float, size: int, seed: int
) -> tuple[dict[bool, np.ndarray], HistogramChunks]:
    """Aggregate blocks from :func:`advanced` and build root histograms for the next ``size`` trees in one pass.

    Totals are keyed by the held-out flag. Each concatenates the weighted row count, the losses and the leaf counts.
    """
    _, salts = _make_rng_and_salts(size, seed)

    def aggregate_partition(partition: Iterator[dict]) -> _PackedHistograms:
        partition = list(partition)
        for block in partition:
            totals = np.concatenate(
                [[block["copies"].sum()], block["losses"], block["leaf_rows"]]
            )
            yield _HELD_OUT_TOTALS if block["held_out"] else _TRAINING_TOTALS, totals
        if size:
            yield from _build_root_histograms(ranges, salts, row_share, partition)

    chunks = list(_merge_histograms(blocks.mapPartitions(aggregate_partition)))
    totals = {key == _HELD_OUT_TOTALS: chunk for key, chunk in chunks if key < 0}
    return totals, chunks[len(totals) :]


def _make_rng_and_salts(size: int, seed: int) -> tuple[np.random.Generator, np.ndarray]:
    rng = np.random.default_rng(seed % 2**64)
    return rng, rng.integers(2**64, size=size, dtype=np.uint64) | np.uint64(1)


def _compute_gradients_and_hessians(block: dict) -> np.ndarray:
    """Return each row's negative gradient (real part) and Hessian (imaginary part), weighted by ``copies``."""
    probability = (1 + np.tanh(block["log_odds"] / 2)) / 2
    grad_hess = (
        block["label"]
        - probability
        + 1j * np.maximum(probability * (1 - probability), _MIN_HESSIAN)
    )
    return (
        np.rint(grad_hess / _QUANTIZATION_STEP) * _QUANTIZATION_STEP * block["copies"]
    )


def _build_root_histograms(
    ranges: FeatureBins, salts: np.ndarray, row_share: float, blocks: Iterable[dict]
) -> _PackedHistograms:
    training = [block for block in blocks if not block["held_out"]]
    if (
        len(salts) >= _MIN_BATCHED_ROOTS
        and sum(len(block["label"]) for block in training) >= _MIN_JOINT_ROWS
    ):
        return _build_batched_root_histograms(ranges, salts, row_share, training)
    roots, _ = _flatten_trees([_Node() for _ in salts], 0)
    return _build_node_histograms(
        roots, roots.roots, ranges, salts, row_share, training
    )


def _build_batched_root_histograms(
    ranges: FeatureBins, salts: np.ndarray, row_share: float, training: list[dict]
) -> _PackedHistograms:
    """Build all root histograms of a partition at once, as per-bin dot products of row statistics and sample counts."""
    _freeze_gc()
    _enable_memory_reuse()
    poisson_table = _draw_counts(row_share)
    count_scale = _compute_count_scale(training, poisson_table)
    histograms = np.zeros((len(salts), ranges.starts[-1] + 1), np.complex128)
    # Pad to whole machine words, since such rows are the fastest to gather.
    padded_salts = np.pad(salts, (0, -len(salts) % 8))
    for block in training:
        grad_hess = _compute_gradients_and_hessians(block)
        sample_counts = _draws(block["ticket"][:, None], padded_salts, poisson_table)
        row_stats = np.stack([grad_hess.real, grad_hess.imag + count_scale])
        real, imaginary = np.zeros((2, histograms.shape[1], len(padded_salts)))
        for rows, first_bin, bin_ends in _group_rows_by_bin(block, ranges):
            sorted_counts, (gradients, hessians) = sample_counts.take(
                rows, axis=0
            ), row_stats.take(rows, axis=1)
            for bin_index, (start, end) in enumerate(
                pairwise([0, *bin_ends]), first_bin
            ):
                weights = sorted_counts[start:end].astype(np.float64)
                gradients[start:end].dot(weights, real[bin_index])
                hessians[start:end].dot(weights, imaginary[bin_index])
        histograms.real += real.T[: len(salts)]
        histograms.imag += imaginary.T[: len(salts)]
    for start in range(0, len(salts), _NODES_PER_BATCH):
        yield start, _pack_histograms(
            histograms[start : start + _NODES_PER_BATCH], count_scale
        )


def _group_rows_by_bin(
    block: dict, ranges: FeatureBins
) -> Iterator[tuple[np.ndarray, int, list[int]]]:
    """Yield, for each feature, the row indices sorted by bin, the first bin's index and each bin's end offset.

    Rows in the feature's most frequent bin are skipped. A final item assigns all rows to the totals bin.
    """
    for bins, start, most_frequent_bin in zip(
        block["bins"], ranges.starts.tolist(), ranges.common.tolist()
    ):
        rows = np.flatnonzero(bins != most_frequent_bin - start)
        row_bins = bins.take(rows)
        yield rows.take(row_bins.argsort(kind="stable")), start, np.bincount(
            row_bins
        ).cumsum().tolist()
    yield np.arange(len(block["label"])), ranges.starts[-1], [len(block["label"])]


def _build_node_histograms(
    trees: Trees,
    places: np.ndarray,
    ranges: FeatureBins,
    salts: np.ndarray,
    row_share: float,
    blocks: Iterable[dict],
) -> _PackedHistograms:
    """Build a partition's histograms for the node indices in ``places``, one at a time to stay in the CPU cache."""
    _freeze_gc()
    _enable_memory_reuse()
    training = [block for block in blocks if not block["held_out"]]
    poisson_table = _draw_counts(row_share)
    count_scale = _compute_count_scale(training, poisson_table)
    routed_blocks = [
        (
            block,
            _compute_gradients_and_hessians(block) + 1j * count_scale,
            list(leaves_by_tree(trees, block["bins"])),
        )
        for block in training
    ]
    tree_indices = np.searchsorted(trees.roots, places, side="right") - 1
    nodes = list(
        zip(tree_indices.tolist(), (places - trees.roots[tree_indices]).tolist())
    )

    def accumulate_histogram(sums: np.ndarray, tree_index: int, node: int) -> None:
        for block, row_stats, leaves in routed_blocks:
            rows = np.flatnonzero(leaves[tree_index] == node)
            sample_counts = _draws(
                block["ticket"].take(rows), salts[tree_index], poisson_table
            )
            in_bag = np.flatnonzero(sample_counts > 0)
            rows = rows.take(in_bag)
            weights = row_stats.take(rows) * sample_counts.take(in_bag)
            for start in range(0, len(rows), _VISITS_PER_BATCH):
                row_slice = slice(start, start + _VISITS_PER_BATCH)
                width = int(block["width"][rows[row_slice][-1]])
                bin_indices = (
                    block["cells"]
                    .take(rows[row_slice], axis=0)[:, :width]
                    .astype(np.intp)
                )
                np.add.at(sums, bin_indices.ravel(), weights[row_slice].repeat(width))

    for start in range(0, len(nodes), _NODES_PER_BATCH):
        batch = nodes[start : start + _NODES_PER_BATCH]
        histograms = np.zeros((len(batch), ranges.starts[-1] + 1), np.complex128)
        for histogram, node in zip(histograms, batch):
            accumulate_histogram(histogram, *node)
        yield start, _pack_histograms(histograms, count_scale)


def _draws(
    row_hashes: np.ndarray, salts: np.ndarray, poisson_table: np.ndarray
) -> np.ndarray:
    """Return the bootstrap sample counts for the given row hashes and per-tree salts."""
    return poisson_table.take(
        (salts * row_hashes >> np.uint64(64 - _SAMPLING_BITS)).view(np.int64)
    )


def _compute_count_scale(training: list[dict], poisson_table: np.ndarray) -> float:
    """Return a sample count multiplier above any Hessian sum, so one complex sum can hold all three statistics."""
    return (
        2.0
        ** int(
            sum(block["copies"].sum() for block in training) / 4 * poisson_table[-1]
        ).bit_length()
    )


def _pack_histograms(sums: np.ndarray, count_scale: float) -> tuple:
    """Encode complex histograms as their shape, a non-empty bin bitmask, and those bins' gradients, Hessians and counts."""
    non_empty = sums.imag > 0
    sums = sums.take(np.flatnonzero(non_empty))
    counts = np.floor(sums.imag / count_scale)
    grad_hess = sums.real.astype(np.float32), (sums.imag - counts * count_scale).astype(
        np.float32
    )
    return (
        non_empty.shape,
        np.packbits(non_empty),
        *grad_hess,
        counts.astype(np.min_scalar_type(int(counts.max(initial=0)))),
    )


def _unpack_histograms(chunk: tuple | np.ndarray) -> np.ndarray:
    """Decode :func:`_pack_histograms` output to shape (node, statistic, bin). Dense arrays are returned unchanged."""
    if isinstance(chunk, np.ndarray):
        return chunk
    shape, bitmask, *stats = chunk
    histograms = np.zeros((len(stats), *shape), np.float32)
    bin_indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
    for histogram, values in zip(histograms, stats):
        histogram.ravel()[bin_indices] = values.astype(np.float32, copy=False)
    return histograms.swapaxes(0, 1)


def _freeze_gc() -> None:
    """Freeze long-lived objects so a worker's GC doesn't rescan loaded modules after each of a fit's many short tasks."""
    # Checking the freeze count instead would traverse every frozen object.
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _enable_memory_reuse() -> None:
    """Make the allocator retain freed memory for the next pass, avoiding the page faults of reacquiring it from the OS."""
    # After freeing a buffer, glibc retains up to twice its size. This one is never written, so it uses no physical memory.
    np.empty(_REUSABLE_BUFFER_BYTES, np.uint8)


def _draw_counts(mean: float) -> np.ndarray:
    """Return a lookup table of evenly spaced Poisson quantiles, used as counts for sampling with replacement."""
    probabilities = [
        math.exp(-mean) * mean**count / math.factorial(count)
        for count in range(_SAMPLING_BITS)
    ]
    scaled_cdf = np.rint(np.cumsum(probabilities) * 2**_SAMPLING_BITS).astype(np.intp)
    return np.arange(len(probabilities), dtype=np.uint8).repeat(
        np.diff(scaled_cdf, prepend=0)
    )


def _merge_histograms(chunks_rdd: RDD) -> HistogramChunks:
    def add_chunks(left: tuple | np.ndarray, right: tuple | np.ndarray) -> np.ndarray:
        return np.add(
            _unpack_histograms(left), _unpack_histograms(right), dtype=np.float64
        )

    num_partitions = chunks_rdd.getNumPartitions()
    if num_partitions > MAX_UNMERGED_TASKS:
        chunks_rdd = chunks_rdd.reduceByKey(
            add_chunks,
            math.ceil(num_partitions / MAX_UNMERGED_TASKS),
            lambda key: key // _NODES_PER_BATCH,
        )
    chunks_by_key = {}
    for key, chunk in chunks_rdd.collect():
        chunks_by_key.setdefault(key, []).append(chunk)
    if num_partitions > MAX_UNMERGED_TASKS:
        chunks_rdd.cleanShuffleDependencies()
    return (
        (key, _unpack_histograms(reduce(add_chunks, chunks_by_key.pop(key))))
        for key in sorted(chunks_by_key)
    )


def _cumulative_histograms(
    sums: np.ndarray, parents: tuple[np.ndarray, ...], ranges: FeatureBins
) -> np.ndarray:
    """Return cumulative sums over each feature's bins, with shape (statistic, node, bin). Siblings come last."""
    cumulative = np.empty((3, len(sums) + len(parents), ranges.starts[-1]))
    sums, bin_stats = sums.swapaxes(0, 1), cumulative[:, : len(sums)]
    totals, bin_stats[:] = sums[..., -1:], sums[..., :-1]
    bin_stats[..., ranges.common] = 0
    bin_stats[..., ranges.common] = totals - np.add.reduceat(
        bin_stats, ranges.starts[:-1], axis=-1
    )
    bin_stats[..., ranges.starts[1:-1]] -= totals
    np.cumsum(bin_stats, axis=-1, out=bin_stats)
    for index, parent in enumerate(parents):
        np.subtract(
            parent, bin_stats[:, index], out=cumulative[:, len(parents) + index]
        )
    return cumulative


def _find_best_splits(
    nodes: tuple[_Node, ...],
    cumulative: np.ndarray,
    ranges: FeatureBins,
    settings: BoostingSettings,
    rng: np.random.Generator,
) -> None:
    """Assign each node the split that minimizes weighted variance over a random subset of the features."""
    bins_per_feature = np.diff(ranges.starts)
    totals = cumulative[..., -1:]
    (left_gradient, left_hessian, left_count), (
        total_gradient,
        total_hessian,
        total_count,
    ) = (cumulative, totals)
    right_hessian = total_hessian - left_hessian
    min_hessian = max(settings.min_leaf_curvature, _QUANTIZATION_STEP)

    # Only split after a non-empty bin.
    is_candidate = np.empty(left_count.shape, bool)
    np.greater(left_count[:, 1:], left_count[:, :-1], out=is_candidate[:, 1:])
    is_candidate[:, ranges.starts[:-1]] = True
    feature_mask = np.arange(len(bins_per_feature)) < math.ceil(
        settings.feature_share * len(bins_per_feature)
    )
    is_candidate &= rng.permuted(np.tile(feature_mask, (len(nodes), 1)), axis=1).repeat(
        bins_per_feature, axis=1
    )
    is_candidate &= (left_hessian >= min_hessian) & (right_hessian >= min_hessian)
    is_candidate &= (left_count >= settings.min_leaf_rows) & (
        left_count <= total_count - settings.min_leaf_rows
    )

    gains = left_gradient * right_hessian
    scratch = total_gradient - left_gradient
    gains -= np.multiply(scratch, left_hessian, out=scratch)
    gains *= gains
    gains *= is_candidate
    denominator = np.multiply(left_hessian, right_hessian, out=scratch)
    denominator *= total_hessian**2
    gains /= np.maximum(denominator, _QUANTIZATION_STEP**4, out=denominator)

    node_indices = np.arange(len(nodes))
    best_bins = gains.argmax(axis=1)
    features = np.searchsorted(ranges.starts, best_bins, side="right") - 1
    node_stats = totals[..., 0]
    left_stats = cumulative[:, node_indices, best_bins]
    columns = (
        node_stats.T,
        gains[node_indices, best_bins],
        features,
        best_bins - ranges.starts[features],
        left_stats.T,
        (node_stats - left_stats).T,
    )
    for node, total, gain, feature, last_bin, *child_stats in zip(
        nodes, *(column.tolist() for column in columns)
    ):
        node.gradient, node.curvature, node.drawn = total
        if gain > _MIN_GAIN and settings.max_depth:
            node.gain, node.feature, node.last_bin = gain, feature, last_bin
            node.children = tuple(_Node(*stats) for stats in child_stats)


def _can_split(node: _Node, settings: BoostingSettings) -> bool:
    return (
        node.drawn >= 2 * settings.min_leaf_rows
        and node.curvature >= 2 * settings.min_leaf_curvature
    )


def _flatten_trees(roots: list[_Node], depth: int) -> tuple[Trees, np.ndarray]:
    """Set each node's ``place`` to its preorder index, and return the trees and node statistics as arrays."""
    nodes, stack = [], roots[::-1]
    while stack:
        node = stack.pop()
        node.place = len(nodes)
        nodes.append(node)
        stack += node.children[::-1]
    trees = Trees(
        depth,
        np.array([root.place for root in roots]),
        np.array(
            [[child.place for child in node.children or (node, node)] for node in nodes]
        ),
        np.array([node.feature for node in nodes]),
        np.array(
            [node.last_bin for node in nodes],
            np.min_scalar_type(max(node.last_bin for node in nodes)),
        ),
        np.array(
            [node.gradient / node.curvature if node.drawn else 0.0 for node in nodes]
        ),
    )
    return trees, np.array([(node.curvature, node.drawn, node.gain) for node in nodes])
