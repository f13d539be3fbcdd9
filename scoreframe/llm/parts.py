"""Look up every text window against the rest of the corpus, shuffling only a few bytes per window.

Documents are hashed into partitions of bounded size. Each partition pre-aggregates its windows to one record
per distinct key and packs the records into one row per shard of the key space. A shard receives all records
for its keys and returns one value per record in input order, so records need no origin identifier.
A shard receives each key at most once per partition, which limits skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreframe.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    release_buffers,
)
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column, sanitize_text
from scoreframe.operators.joins import salted_left_join
from scoreframe.operators.shaping import create_local_df

PARTITION_BYTES = 8 << 20
"""Default bytes of text per partition. A task needs about twenty times as much memory."""

_ROW_BYTES = 64
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_MESSAGE_SCHEMA = "part long, shard long, payload binary"


class CorpusPartition(NamedTuple):
    """One partition's documents in ascending id order, and the replies to its earlier lookups."""

    ids: np.ndarray
    texts: pa.Array
    replies: list[np.ndarray]


@dataclass(frozen=True)
class PartitionedCorpus:
    """A hash-partitioned corpus and the lookup replies accumulated for each partition.

    If duplicate rows would overflow a partition, the rows are deduplicated first. ``copies`` then holds
    every input row without its text, and results are joined back on the ``original`` key.
    """

    rows: DataFrame
    count: int
    carried: list[str]
    copies: DataFrame | None = None
    replies: tuple[DataFrame, ...] = ()

    @classmethod
    def deal(
        cls,
        documents: DataFrame,
        key: str,
        text: str,
        part_bytes: int = PARTITION_BYTES,
    ) -> PartitionedCorpus:
        """Partition documents by a hash of id and text, so a retried task gets the same partition.

        Null ids sort last.
        """
        passthrough_cols = documents.drop(text).columns
        rows = documents.select(
            coalesce(column(key).cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
            sanitize_text(text).alias("text"),
            *(
                column(name).alias(f"carried_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )
        digest = xxhash64("id", "text")
        row_bytes = octet_length("text") + _ROW_BYTES
        group_sizes = rows.groupBy(digest).agg(
            F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("single")
        )
        total_bytes, max_duplicate_bytes = (
            value or 0
            for value in group_sizes.selectExpr(
                "sum(together)", "max(together - single)"
            ).first()
        )
        copies = None
        if max_duplicate_bytes > part_bytes:
            dedup_key = concat_ws(" ", "id", sha2("text", 256)).alias("original")
            copies = rows.select("*", dedup_key).drop("id", "text")
            rows = stored(rows.select("id", "text").distinct().select("*", dedup_key))
        num_partitions = max(
            math.ceil(total_bytes / part_bytes),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            rows.withColumn("part", pmod(digest, lit(num_partitions))),
            num_partitions,
            passthrough_cols,
            copies,
        )

    def ask(
        self,
        request_fn: Callable[[CorpusPartition], tuple[np.ndarray, np.ndarray]],
        reply_fn: Callable[[np.ndarray], np.ndarray],
        record_dtype: np.dtype,
    ) -> PartitionedCorpus:
        """Send lookup records to the shards and append the results to each partition's ``replies`` as bytes.

        ``request_fn`` returns ascending, uniformly distributed 64-bit keys and one ``record_dtype`` record per key.
        ``reply_fn`` receives all records of a shard and returns one number per record.
        """
        num_shards = self.count

        def build_requests(partition: CorpusPartition, rows: pa.Table) -> pa.Table:
            keys, records = request_fn(partition)
            shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
            shard_starts = np.flatnonzero(run_start_mask(shard_ids))
            payloads = to_binary_array(records, np.append(shard_starts, len(keys)))
            partition_ids = pa.repeat(rows["part"][0], len(shard_starts))
            return pa.table(
                {
                    "part": partition_ids,
                    "shard": shard_ids[shard_starts],
                    "payload": payloads,
                }
            )

        def build_replies(requests: pa.Table) -> pa.Table:
            data, offsets = flatten_bytes(requests["payload"])
            payloads = to_binary_array(
                reply_fn(data.view(record_dtype)), offsets // record_dtype.itemsize
            )
            return pa.table(
                {
                    "part": requests["part"],
                    "shard": requests["shard"],
                    "payload": payloads,
                }
            )

        # Materialize only earlier replies. The newest stay lazy so ask() and finish() share one shuffle of the texts.
        materialized = replace(
            self, replies=(*self.replies[:-1], *map(stored, self.replies[-1:]))
        )
        replies = (
            materialized._each(build_requests, StructType.fromDDL(_MESSAGE_SCHEMA))
            .groupBy("shard")
            .applyInArrow(build_replies, _MESSAGE_SCHEMA)
        )
        return replace(self, replies=(*materialized.replies, replies))

    def finish(
        self,
        partition_fn: Callable[[CorpusPartition], list[pa.Array | np.ndarray]],
        ddl: str,
    ) -> DataFrame:
        """Return the non-text input columns, then those from ``partition_fn``, which replace any of the same name."""
        result_schema = StructType.fromDDL(ddl)
        alias_to_name = {
            f"carried_{i}": name
            for i, name in enumerate(self.carried)
            if name.lower() not in result_schema.names
        }
        passthrough_cols = list(alias_to_name) if self.copies is None else ["original"]
        schema = StructType(
            [
                *(self.rows.schema[name] for name in passthrough_cols),
                *result_schema.fields,
            ]
        )

        def compute_results(partition: CorpusPartition, rows: pa.Table) -> pa.Table:
            return pa.table(
                [*(rows[name] for name in passthrough_cols), *partition_fn(partition)],
                schema.names,
            )

        results = self._each(compute_results, schema)
        if self.copies is not None:
            results = salted_left_join(self.copies, results, "original").select(
                *alias_to_name, *result_schema.names
            )
        return results.toDF(*alias_to_name.values(), *result_schema.names)

    def _each(
        self,
        partition_fn: Callable[[CorpusPartition, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        num_lookups = len(self.replies)
        empty_table = to_arrow_schema(schema).empty_table()
        replies = create_local_df(
            self.rows.sparkSession, [], f"{_MESSAGE_SCHEMA}, question int"
        )
        for lookup_index, lookup_replies in enumerate(self.replies):
            replies = replies.union(
                lookup_replies.withColumn("question", lit(lookup_index))
            )

        def process_partition(rows: pa.Table, messages: pa.Table) -> pa.Table:
            release_buffers()
            if not len(rows):
                return empty_table
            rows, messages = rows.sort_by(
                [("id", "ascending"), ("text", "ascending")]
            ), messages.sort_by("shard")
            payloads = [
                messages["payload"].filter(pc.equal(messages["question"], i))
                for i in range(num_lookups)
            ]
            partition = CorpusPartition(
                rows["id"].to_numpy(),
                rows["text"].combine_chunks(),
                [flatten_bytes(payload)[0] for payload in payloads],
            )
            return partition_fn(partition, rows)

        replies_by_partition = replies.withColumnRenamed("part", "addressee").groupBy(
            "addressee"
        )
        return (
            self.rows.groupBy("part")
            .cogroup(replies_by_partition)
            .applyInArrow(process_partition, schema)
        )
