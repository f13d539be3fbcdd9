"""Find near-duplicate vectors by cosine similarity using a forest of random-projection trees.

Each node splits its vectors on its own random hyperplane (Dasgupta and Freund, 2008), and vectors close
to the plane spill into both children (Liu et al., 2004). Candidate pairs that share a leaf are verified exactly.

The hyperplanes pass through the origin and are generated from the seed, so no fitting is needed and the
probability of finding a pair depends only on its angle. The number of trees is chosen to reach the target
recall at the threshold; more similar pairs have higher recall. Oversized leaves caused by dense clusters are
compared exhaustively, in tiles of bounded size. Pairs are never emitted: each leaf returns counts and a
spanning forest, and a pair is counted only in the lowest-numbered leaf that contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from scoreframe.llm.arrays import to_padded_matrix, splitmix64
from scoreframe.llm.components import connected_components, contract
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column
from scoreframe.llm.vectors import finite_vector_or_null
from scoreframe.operators.joins import salted_left_join
from scoreframe.runtime import get_shuffle_parallelism

_NUM_HYPERPLANES = 1024
_VALUES_PER_BATCH = 1 << 20
_LEAVES_PER_BATCH = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for the random-projection forest.

    Attributes:
        recall: Target probability of finding a pair whose similarity is exactly at the threshold.
        leaf_size: Mean number of vectors per leaf before spilling. Determines the tree depth.
        spill: Margin around a hyperplane within which a vector goes to both children, in standard
            deviations of its projection.
        tile_size: Larger leaves are split into groups of about this size, which are compared pairwise.
    """

    recall: float = 0.995
    leaf_size: int = 256
    spill: float = 0.08
    min_trees: int = 8
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall < 1
            or min(self.leaf_size, self.tile_size, self.min_trees) < 1
            or self.spill < 0
        ):
            raise ValueError(
                "recall must be between 0 and 1, sizes positive and spill at least 0."
            )


@dataclass(frozen=True)
class ProjectionForest:
    """Random-projection trees of equal depth. Each node's heap-style index is hashed to select its hyperplane."""

    trees: int
    depth: int
    spill: float
    planes: np.ndarray

    @classmethod
    def plan(
        cls, num_vectors: int, dim: int, threshold: float, settings: ForestSettings
    ) -> ProjectionForest:
        """Build a forest sized for ``num_vectors`` vectors and the target recall."""
        depth = max(1, math.ceil(math.log2(max(num_vectors, 1) / settings.leaf_size)))
        rng = np.random.default_rng(settings.seed)
        # Gaussian projections of two unit vectors are standard normals whose correlation is their cosine similarity.
        proj_a, noise = rng.standard_normal((2, 200_000))
        proj_b = threshold * proj_a + math.sqrt(1 - threshold**2) * noise
        split_prob = np.mean(
            (proj_a * proj_b < 0)
            & (np.minimum(abs(proj_a), abs(proj_b)) > settings.spill)
        )
        miss_prob = max(1 - (1 - split_prob) ** depth, 1e-9)
        num_trees = max(
            settings.min_trees,
            math.ceil(math.log(1 - settings.recall) / math.log(miss_prob)),
        )
        return cls(
            num_trees,
            depth,
            settings.spill,
            rng.standard_normal((_NUM_HYPERPLANES, dim)),
        )

    def leaves(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route unit vectors through every tree and yield batches of row indices and their leaf ids."""
        batch_size = max(1, _VALUES_PER_BATCH // (self.trees * unit_vectors.shape[1]))
        for start in range(0, len(unit_vectors), batch_size):
            rows = np.repeat(
                np.arange(start, min(start + batch_size, len(unit_vectors))), self.trees
            )
            nodes = np.resize(np.arange(self.trees, 2 * self.trees), len(rows))
            for _ in range(self.depth):
                projections = (
                    unit_vectors[rows]
                    * self.planes[splitmix64(nodes) % _NUM_HYPERPLANES]
                ).sum(axis=1)
                left = projections <= self.spill
                right = projections >= -self.spill
                rows = np.append(rows[left], rows[right])
                nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
            yield rows, nodes

    def meet_before(self, unit_vectors: np.ndarray, leaf_id: int) -> np.ndarray:
        """Return a boolean matrix marking the vector pairs that share a leaf with an id below ``leaf_id``."""
        rows, leaves = map(np.concatenate, zip(*self.leaves(unit_vectors)))
        rows, (_, leaf_idx, sizes) = rows[leaves < leaf_id], np.unique(
            leaves[leaves < leaf_id], False, True, True
        )
        rows = rows[sizes[leaf_idx] > 1]
        leaf_idx = (np.cumsum(sizes > 1) - 1)[leaf_idx[sizes[leaf_idx] > 1]]
        shares_leaf = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
        for batch_idx in np.unique(leaf_idx // _LEAVES_PER_BATCH):
            in_batch = leaf_idx // _LEAVES_PER_BATCH == batch_idx
            cols = leaf_idx[in_batch] % _LEAVES_PER_BATCH
            membership = np.zeros((len(unit_vectors), cols.max() + 1), np.float32)
            membership[rows[in_batch], cols] = 1
            shares_leaf |= membership @ membership.T > 0
        return shares_leaf


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: ForestSettings = ForestSettings(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    Returns one row per input row with ``key``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id).
    Other columns are ignored. A row with a null id, or whose vector is null, zero or has non-finite values,
    has no links and is kept. Shorter vectors are zero-padded. Identical vectors, including duplicate rows,
    are always linked and are deduplicated before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}.")
    df = vectors.select(
        column(key).cast("long").alias("id"),
        finite_vector_or_null(vector).alias("vector"),
    )
    is_valid = expr("id IS NOT NULL AND exists(vector, value -> value != 0)")
    df = df.withColumn(
        "digest", when(is_valid, struct(xxhash64("vector"), xxhash64(lit(1), "vector")))
    )
    agg_exprs = [
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    distinct_df = df.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    distinct_df = stored(distinct_df.withColumn("row", monotonically_increasing_id()))
    num_vectors, dim = distinct_df.agg(count("*"), F.max(size("vector"))).first()

    forest = ProjectionForest.plan(num_vectors, dim or 1, threshold, settings)
    links_df = stored(_compare_within_leaves(distinct_df, forest, threshold, settings))
    components_df = (
        distinct_df.join(
            links_df.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        .join(connected_components(links_df.filter("node != other")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    return salted_left_join(df.select("id", "digest"), components_df, "digest").select(
        col("id").alias(key),
        expr("coalesce(links, 0) AS n_links"),
        expr("coalesce(component, id) AS component_id"),
        expr("coalesce(component = id, true) AS kept"),
    )


def _compare_within_leaves(
    distinct_df: DataFrame,
    forest: ProjectionForest,
    threshold: float,
    settings: ForestSettings,
) -> DataFrame:
    """Return one row per tile and linked vector, with its ``links`` count and spanning-forest root (``other``)."""
    dim = forest.planes.shape[1]

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled, norms = _rescale_vectors(batch["vector"], dim)
            for rows, leaves in forest.leaves(scaled / norms[:, None]):
                yield pa.record_batch({"row": batch["row"].take(rows), "leaf": leaves})

    def compare_tile(tile: pa.Table) -> pa.Table:
        scaled, norms = _rescale_vectors(tile["vector"], dim)
        similarities = scaled @ scaled.T
        similarities /= np.outer(norms, norms)
        adjacency = np.triu(similarities >= threshold, 1)
        if tile["low"][0] != tile["high"][0]:
            adjacency &= np.not_equal.outer(*[tile["group"].to_numpy()] * 2)
        adjacency |= adjacency.T
        linked_idx = np.flatnonzero(adjacency.any(axis=1))
        tile = tile.take(linked_idx)
        adjacency = adjacency[np.ix_(linked_idx, linked_idx)]
        nodes = tile["node"].to_numpy()
        link_counts = np.zeros(0, np.int64)
        roots = np.arange(len(linked_idx))
        if len(linked_idx):
            adjacency &= ~forest.meet_before(
                scaled[linked_idx] / norms[linked_idx, None], tile["leaf"][0].as_py()
            )
            link_counts = adjacency @ tile["copies"].to_numpy()
            members, member_roots = contract(*np.nonzero(np.triu(adjacency)))
            roots[members] = member_roots
        return pa.table(
            {
                "row": tile["row"],
                "links": link_counts,
                "node": nodes,
                "other": nodes[roots],
            }
        ).filter(link_counts > 0)

    leaves_df = stored(
        distinct_df.select("row", "vector").mapInArrow(
            assign_leaves, "row long, leaf long"
        )
    )
    oversized_df = (
        leaves_df.groupBy("leaf")
        .agg(ceil(count("*") / settings.tile_size).alias("groups"))
        .filter("groups > 1")
    )
    grouped_df = (
        salted_left_join(leaves_df, oversized_df, "leaf")
        .fillna({"groups": 1})
        .join(distinct_df.drop("digest"), "row")
    )
    grouped_df = grouped_df.withColumn("group", expr("pmod(xxhash64(row), groups)"))
    tiled_df = grouped_df.selectExpr("*", "explode(sequence(0, groups - 1)) AS partner")
    tiled_df = tiled_df.selectExpr(
        "*", "least(group, partner) AS low", "greatest(group, partner) AS high"
    )
    partitioned_df = tiled_df.drop("groups", "partner").repartition(
        get_shuffle_parallelism(distinct_df.sparkSession), "leaf", "low", "high"
    )
    return partitioned_df.groupBy("leaf", "low", "high").applyInArrow(
        compare_tile, "row long, links long, node long, other long"
    )


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two so squaring can't overflow; return the scaled vectors and L2 norms."""
    matrix = to_padded_matrix(vectors, dim)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
