"""Materialize intermediate tables in the session's shared directory so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreframe.runtime import new_work_dir, session_settings

# Upstream shuffle files are no longer needed once the table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Compute a table once, as Parquet below ``spark.checkpoint.dir``, and return it without its lineage.

    Unlike a checkpoint it is compressed, can be read column by column and has a known size.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
