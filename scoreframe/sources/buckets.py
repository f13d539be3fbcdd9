"""Parquet directories bucketed and sorted by a key, so joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table to write it or plan its scan. Dropping the external table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreframe.functions.sql_text import quoted
from scoreframe.runtime import get_shuffle_parallelism
from scoreframe.sources.files import HadoopPath


class BucketSpec(NamedTuple):
    """The bucketing ``key`` and ``number`` of buckets for a table with unique, non-null keys."""

    key: str
    number: int

    @classmethod
    def like_a_shuffle(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Use one bucket per shuffle task, so an aggregation by ``key`` is written without another shuffle."""
        return cls(key, get_shuffle_parallelism(spark))

    def write(self, rows: DataFrame, directory: HadoopPath) -> None:
        """Write one sorted file per bucket to a new directory."""
        writer = (
            rows.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(directory.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=directory.qualified_path())

    def read(self, directory: HadoopPath, schema: StructType) -> DataFrame:
        """Read a table written by :meth:`write`. Filters on the key benefit from bucket pruning."""
        quoted_key = quoted(self.key)
        storage_ddl = f"USING parquet CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {self.number} BUCKETS LOCATION :path"
        with _temporary_table_name(directory.spark) as table_name:
            directory.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_ddl}",
                {"path": directory.qualified_path()},
            )
            bucketed_df = directory.spark.table(table_name)
        # In Spark 4.1, a union of bare columnar scans reports bucket partitioning without preserving it, which splits
        # groups. The filter preserves it, and dropping the table qualifiers lets Spark match the partitionings.
        return bucketed_df.filter(f"{quoted_key} IS NOT NULL").toDF(*schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"scoreframe_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
