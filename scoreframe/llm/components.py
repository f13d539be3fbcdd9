"""Connected components of an edge list, used by the near-duplicate operators.

Each iteration contracts the edges within every batch and then applies the large-star and small-star
operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A hub has one row per
batch regardless of its degree, which avoids hot keys in the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    size,
)

from scoreframe.llm.arrays import run_start_mask, to_list_array
from scoreframe.llm.scratch import stored

EDGE_SCHEMA = "node long, other long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges between ``node`` and ``other``, which must not be null.

    The component id is its smallest node id. That node is omitted from the output, as are isolated nodes.
    """
    edges_df = stored(edges_df.select("node", "other"))
    while True:
        edges_df = stored(_compress_paths(edges_df.select("node", "other")))
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", col("other").alias("component"))


def contract(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each non-root node to the smallest node in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = node_ids[root] < node_ids
    return node_ids[is_non_root], node_ids[root[is_non_root]]


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Run one round of path compression. If no row has ``moved`` set, all nodes point to their component's minimum."""
    stars_df = edges_df.mapInArrow(_contract_to_stars, "hub long, members array<long>")
    parents_df = stars_df.select(
        col("hub").alias("parent"), explode("members").alias("hub")
    )
    reparented_df = stars_df.join(
        parents_df.groupBy("hub").agg(F.min("parent").alias("parent")), "hub", "left"
    ).select(
        explode("members").alias("node"),
        coalesce("parent", "hub").alias("target"),
        col("parent").isNotNull().alias("moved"),
    )
    targets_df = reparented_df.groupBy("node").agg(
        collect_set("target").alias("targets"), F.max("moved").alias("moved")
    )
    return targets_df.select(
        explode(array_append("targets", col("node"))).alias("node"),
        array_min("targets").alias("other"),
        (col("moved") | (size("targets") > 1)).alias("moved"),
    ).filter("node != other")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, hubs = contract(batch["node"].to_numpy(), batch["other"].to_numpy())
        order = np.argsort(hubs)
        group_starts = np.flatnonzero(run_start_mask(hubs[order]))
        member_lists = to_list_array(
            members[order], np.append(group_starts, len(order))
        )
        yield pa.record_batch(
            {"hub": hubs[order[group_starts]], "members": member_lists}
        )
