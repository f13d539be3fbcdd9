"""Exact top-k search by integer inner product, using block-max pruning.

Implements Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024),
with dimensions as terms. A block covers a range of ids. It stores a forward index of its vectors, their
per-dimension maximum and, for negative query weights, their per-dimension minimum. A query uses these to
compute an upper bound per block, scores blocks in descending bound order, and stops when the bounds fall
below its k-th score. The speedup depends on how similar vectors with adjacent ids are; the result does not.

The index is split into segments and the queries into batches. Both grow with the data, so neither is
broadcast: each batch is joined to each segment, and the per-segment top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from scoreframe.llm.arrays import flatten_lists, to_padded_matrix
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column
from scoreframe.llm.vectors import finite_vector_or_null
from scoreframe.runtime import get_shuffle_parallelism

BLOCK_SIZE = 8
SEGMENT_SIZE = 8192
QUERIES_PER_BATCH = 1024

_SEGMENT_SCHEMA = "first_id long, size long, width long, ids binary, forward binary, maxima binary, minima binary"


def quantize_vector(vector: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is not finite."""
    return transform(finite_vector_or_null(vector), lambda value: floor(value * scale))


class Segment(NamedTuple):
    """Vectors sorted by id, with the per-dimension maximum and minimum of each block."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> Segment:
        """Build a segment from a matrix with one vector per row."""
        block_starts = np.arange(0, len(ids), block_size)
        return cls(
            ids,
            vectors,
            np.maximum.reduceat(vectors, block_starts),
            np.minimum.reduceat(vectors, block_starts),
        )

    def search(
        self, query: np.ndarray, k: int, block_size: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding ``exclude_id``, and the number of blocks scored."""
        upper_bounds = self.maxima @ np.maximum(query, 0) + self.minima @ np.minimum(
            query, 0
        )
        pending = np.argsort(-upper_bounds)
        ids = scores = self.ids[:0]
        num_scored = 0
        while len(pending):
            # Doubling the block count each iteration scores at most twice as many blocks as necessary.
            blocks = pending[: num_scored + 1]
            pending = pending[num_scored + 1 :]
            num_scored += len(blocks)
            rows = (blocks[:, None] * block_size + np.arange(block_size)).ravel()
            rows = rows[rows < len(self.ids)]
            rows = rows[self.ids[rows] != exclude_id]
            row_scores = self.forward.take(rows, axis=0) @ query
            if len(ids) == k:
                rows = rows[row_scores >= scores[-1]]
                row_scores = row_scores[row_scores >= scores[-1]]
            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, row_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                # Keep blocks whose bound equals the k-th score: they may hold a tie with a smaller id.
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores, num_scored


@dataclass(frozen=True)
class BlockIndex:
    """A block-max index of integer vectors, materialized as segments. Shorter vectors are zero-padded.

    For both indexed vectors and queries, rows with a null id or vector are dropped, and rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """

    segments: DataFrame
    block_size: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        block_size: int = BLOCK_SIZE,
        segment_size: int = SEGMENT_SIZE,
    ) -> BlockIndex:
        """Build an index over the given vectors."""
        partitioned_df = _select_valid_vectors(
            vectors_df, key, vector
        ).repartitionByRange("id")
        sorted_df = (
            partitioned_df.groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .sortWithinPartitions("id")
        )
        return cls(
            stored(
                sorted_df.mapInArrow(
                    partial(_build_segments, block_size, segment_size), _SEGMENT_SCHEMA
                )
            ),
            block_size,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        skip_own_id: bool = True,
        queries_per_batch: int = QUERIES_PER_BATCH,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``key`` and ``score``.

        Ties are broken by ascending id. The search fails if a score could overflow 64 bits.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        deduped_df = stored(
            _select_valid_vectors(queries_df, key, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        num_batches = max(1, math.ceil(deduped_df.count() / queries_per_batch))
        num_partitions = get_shuffle_parallelism(queries_df.sparkSession)

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        batches_df = deduped_df.groupBy(
            pmod(xxhash64("id"), lit(num_batches)).alias("batch")
        )
        batches_df = batches_df.agg(
            collect_list(struct("id", "vector")).alias("queries")
        )
        segments_df = self.segments.withColumn(
            "lane", pmod(xxhash64("first_id"), lit(num_partitions))
        )
        segments_df = segments_df.withColumn(
            "batch", explode_range(num_batches)
        ).repartition(num_partitions, "batch", "lane")
        tiles_df = segments_df.join(
            batches_df.withColumn("lane", explode_range(num_partitions)).hint("merge"),
            ["batch", "lane"],
        )
        search_fn = partial(_search_tiles, k, self.block_size, skip_own_id)
        hits_df = tiles_df.mapInArrow(search_fn, "query_id long, id long, score long")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        top_k_df = hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
            col("rank") <= k
        )
        return top_k_df.withColumnRenamed("id", key)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter(
        "id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )


def _build_segments(
    block_size: int, segment_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), segment_size):
            rows = batch.slice(start, segment_size)
            width = _max_vector_length(rows["vector"])
            segment = Segment.of(
                rows["id"].to_numpy(),
                to_padded_matrix(rows["vector"], width),
                block_size,
            )
            metadata = {
                "first_id": segment.ids[:1],
                "size": [len(rows)],
                "width": [width],
            }
            yield pa.record_batch(
                metadata
                | {
                    name: [values.tobytes()]
                    for name, values in segment._asdict().items()
                }
            )


def _search_tiles(
    k: int, block_size: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        width = tile["width"].as_py()
        ids, *matrices = (
            np.frombuffer(tile[name].as_buffer(), np.int64) for name in Segment._fields
        )
        segment = Segment(ids, *(matrix.reshape(-1, width) for matrix in matrices))
        query_ids, vectors = tile["queries"].values.flatten()
        query_ids, queries = (
            query_ids.to_numpy(),
            to_padded_matrix(vectors, max(width, _max_vector_length(vectors)))[
                :, :width
            ],
        )
        if (
            np.abs(queries.astype(float))
            @ np.abs(segment.forward.astype(float)).max(axis=0)
        ).max() >= 2.0**63:
            raise OverflowError(
                "The inner products of these vectors may not fit in 64 bits."
            )
        exclude_ids = query_ids if skip_own_id else [None] * len(queries)
        hit_ids, scores, _ = zip(
            *(
                segment.search(query, k, block_size, exclude_id)
                for query, exclude_id in zip(queries, exclude_ids)
            )
        )
        hit_query_ids = np.repeat(query_ids, [len(hits) for hits in hit_ids])
        yield pa.record_batch(
            {
                "query_id": hit_query_ids,
                "id": np.concatenate(hit_ids),
                "score": np.concatenate(scores),
            }
        )


def _max_vector_length(vectors: pa.Array) -> int:
    return max(1, int(np.diff(flatten_lists(vectors)[1]).max()))
