"""Helpers for reading file streams and starting queries that checkpoint alongside their output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreframe.runtime import session_settings
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import TableSchema

BatchHandler = Callable[[DataFrame, int], None]

# State grows with the number of applicants and requests, so keep it on disk unless the session overrides this.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox_stream(
    spark: SparkSession,
    inbox_path: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox_path`` and its subdirectories, using the declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_path)


def start(
    writer: DataStreamWriter, output: VersionedOutput, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    With a ``trigger_interval`` such as '1 minute', the query polls for new files. Without one, it
    processes all available files and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", (output / "progress").path
    ).start()


def start_stateless_stream(
    df: DataFrame,
    batch_handler: BatchHandler,
    output: VersionedOutput,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stateless query that passes each micro-batch and its id to ``batch_handler``."""
    return start(df.writeStream.foreachBatch(batch_handler), output, trigger_interval)


def start_aggregate_stream(
    agg_df: DataFrame,
    batch_handler: BatchHandler,
    output: VersionedOutput,
    trigger_interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a streaming aggregation that passes each micro-batch's updated groups to ``batch_handler``.

    ``state_partitions`` defaults to the session's shuffle partition count and can't be changed after
    the first run. Every micro-batch commits all state partitions, even unchanged ones.
    """
    conf = agg_df.sparkSession.conf
    settings = {
        name: conf.get(name, value) for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query copies the session config at startup, so a temporary override is enough.
    with session_settings(agg_df.sparkSession, settings):
        return start(
            agg_df.writeStream.outputMode("update").foreachBatch(batch_handler),
            output,
            trigger_interval,
        )
