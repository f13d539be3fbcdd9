"""Idempotent Parquet sinks that tolerate replayed micro-batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from scoreframe.sources.outputs import DEFAULT_TABLE, VersionedOutput, OutputVersion

MAX_PENDING_BATCHES = 32
NUM_BUCKETS = 64

_BATCH_COL = "batch_no"
_BUCKET_COL = "key_bucket"


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key: the one with the highest ``order_by`` values.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table. Pending
    changes are merged on read, and compacted into the snapshot once they exceed ``max_pending`` batches.
    The snapshot is hash-partitioned by key into ``buckets``, and only changed buckets are rewritten. The
    bucket count is fixed at table creation. The latest manifest tracks where all data is stored.
    """

    def __init__(
        self,
        output: VersionedOutput,
        key: str,
        order_by: Sequence[str],
        max_pending: int = MAX_PENDING_BATCHES,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._output = output
        self._key = key
        self._order = order_by
        self._max_pending = max_pending
        self._empty = {"changes": [], "snapshot": {}, "buckets": buckets}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._output.latest() is not None

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones, unless the stored row has higher ``order_by`` values."""
        latest = self._output.latest()
        version = self._output.draft()
        metadata = latest.facts if latest else self._empty
        version.write(self._winners(df))
        version.commit(**metadata | {"changes": [*metadata["changes"], version.number]})
        if len(version.facts["changes"]) > self._max_pending:
            self._fold(version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest = self._output.current()
        df = self._changes_and(latest, latest.facts["snapshot"])
        return self._winners(df) if latest.facts["changes"] else df

    def _fold(self, latest: OutputVersion) -> None:
        bucket_expr = pmod(xxhash64(self._key), lit(latest.facts["buckets"])).cast(
            "string"
        )
        changed_buckets = [
            bucket
            for (bucket,) in self._changes_and(latest, [])
            .select(bucket_expr)
            .distinct()
            .collect()
        ]
        version = self._output.draft()
        compacted_df = self._winners(
            self._changes_and(latest, changed_buckets)
        ).withColumn(_BUCKET_COL, bucket_expr)
        version.write(compacted_df, partition_by=[_BUCKET_COL])
        snapshot = latest.facts["snapshot"] | dict.fromkeys(
            changed_buckets, version.number
        )
        version.commit(**latest.facts | {"changes": [], "snapshot": snapshot})

    def _changes_and(self, latest: OutputVersion, buckets: Iterable[str]) -> DataFrame:
        snapshot = latest.facts["snapshot"]
        path_in = self._output.path_in
        snapshot_paths = [
            f"{path_in(snapshot[bucket])}/{_BUCKET_COL}={bucket}"
            for bucket in buckets
            if bucket in snapshot
        ]
        return latest.read_like(
            DEFAULT_TABLE, [*map(path_in, latest.facts["changes"]), *snapshot_paths]
        ).drop(_BUCKET_COL)

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = df.drop(self._key).columns
        latest_row = max_by(struct(*value_columns), struct(*self._order)).alias(
            "winner"
        )
        return df.groupBy(self._key).agg(latest_row).select(self._key, "winner.*")


class AggregateTable:
    """A materialized streaming aggregation that keeps each group's row from the latest batch to update it."""

    def __init__(self, output: VersionedOutput, key: str) -> None:
        self._table = UpsertTable(output, key, [_BATCH_COL])

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the groups updated by a micro-batch."""
        self._table.upsert(
            updates_df.withColumn(_BATCH_COL, lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the latest row for each group."""
        return self._table.read().drop(_BATCH_COL)


def append_batch(
    output: VersionedOutput, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a micro-batch to ``output``, unless it was committed before a restart, and return the stored rows."""
    latest = output.latest()
    if latest and latest.facts[_BATCH_COL] == batch_id:
        return latest.read()
    version = output.draft()
    stored_df = version.write(batch_df)
    output.commit_addition(version, **{_BATCH_COL: batch_id})
    return stored_df


def read_appended_rows(output: VersionedOutput) -> DataFrame:
    """Return all rows written by :func:`append_batch`."""
    return output.read_additions()
