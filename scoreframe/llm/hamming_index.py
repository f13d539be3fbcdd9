"""A hierarchical index over 64-bit codes in Gray order, for finding all pairs within a Hamming distance.

Based on the HA-Index of Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Adjacent codes in Gray order share most of their leading bits. Each node
covers a range of consecutive codes and stores their common bits as a mask and a pattern. Descending the
tree only adds bits to the masks, so the distance between two nodes is a lower bound for their descendants,
and a node pair that exceeds the maximum distance is pruned along with its subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
_PAIRS_PER_BATCH = 4096


class IndexLevel(NamedTuple):
    """The nodes of one tree level: a mask of the bits each node's codes share, and the values of those bits."""

    masks: np.ndarray
    patterns: np.ndarray


def build_index(codes: np.ndarray, min_capacity: int = 0) -> list[IndexLevel]:
    """Return the levels, from leaves to root, of a tree tall enough for at least ``min_capacity`` codes."""
    levels = [IndexLevel(np.full(len(codes), ~np.uint64(0)), codes)]
    while FAN_OUT ** (len(levels) - 1) < max(len(codes), min_capacity):
        masks, patterns = levels[-1]
        group_starts = np.arange(0, len(masks), FAN_OUT)
        common_ones = np.bitwise_and.reduceat(patterns, group_starts)
        levels.append(
            IndexLevel(
                common_ones | np.bitwise_and.reduceat(masks & ~patterns, group_starts),
                common_ones,
            )
        )
    return levels


def find_pairs_within_distance(
    codes: np.ndarray,
    other_codes: np.ndarray | None,
    max_distance: int,
    match_mask: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose codes are within ``max_distance`` and agree on ``match_mask``.

    If ``other_codes`` is None, ``codes`` is self-joined and each pair is yielded once.
    """
    left_tree = build_index(codes, 0 if other_codes is None else len(other_codes))
    right_tree = (
        left_tree if other_codes is None else build_index(other_codes, len(codes))
    )
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(left_tree) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_idx, right_idx = stack.pop()
        left = left_tree[height]
        right = right_tree[height]
        diff_bits = (
            (left.patterns[left_idx] ^ right.patterns[right_idx])
            & left.masks[left_idx]
            & right.masks[right_idx]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & match_mask == 0
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if height == 0:
            non_self_pairs = (
                left_idx != right_idx if other_codes is None else slice(None)
            )
            yield left_idx[non_self_pairs], right_idx[non_self_pairs]
            continue
        if len(left_idx) > _PAIRS_PER_BATCH:
            stack.append(
                (height, left_idx[_PAIRS_PER_BATCH:], right_idx[_PAIRS_PER_BATCH:])
            )
        left_idx = (left_idx[:_PAIRS_PER_BATCH, None] * FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:_PAIRS_PER_BATCH, None] * FAN_OUT + right_child).ravel()
        is_valid = (left_idx < len(left_tree[height - 1].masks)) & (
            right_idx < len(right_tree[height - 1].masks)
        )
        if other_codes is None:
            is_valid &= left_idx <= right_idx
        stack.append((height - 1, left_idx[is_valid], right_idx[is_valid]))
