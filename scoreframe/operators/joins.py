"""Skew-aware joins against lookup tables with one row per join key."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from scoreframe.functions.sql_text import quoted
from scoreframe.operators.shaping import create_local_df
from scoreframe.runtime import get_shuffle_parallelism

# Keys with fewer rows than this are not worth salting.
HOT_KEY_ROWS = 100_000

# Maximum number of keys to broadcast as a filter.
MAX_BROADCAST_KEYS = 200_000

# Maximum number of ids in an IN predicate, which is pushed down to prune buckets and row groups.
MAX_PUSHDOWN_IDS = 2_000

_SALTS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 200

_SALT_COL = "#salt"
_SALT_COUNT_COL = "#salts"


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``, salting hot keys.

    Adaptive query execution can't split a skewed join whose other side comes directly from an
    aggregation, hence the manual salting. A key is hot if it has over ``hot_key_rows`` rows and over
    a quarter of the average rows per task. Its rows are spread over several tasks, and its row in
    ``lookup_df`` is replicated to each. Null keys never match but are also salted.

    Pass ``sizes`` if each key's row count (``size``) is already known. Otherwise counts are estimated
    from a small sample of the key column, which affects the query plan but never the result.
    """
    hot_keys_df = _find_hot_keys(
        _estimate_key_counts(df, key, hot_key_rows) if sizes is None else sizes,
        key,
        hot_key_rows,
    )
    if hot_keys_df is None:
        return df.join(lookup_df, key, "left")

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df), col(key).eqNullSafe(col("#hot")), "left"
        )
        return joined_df.withColumn(_SALT_COUNT_COL, coalesce(_SALT_COUNT_COL, lit(1)))

    # Salt by partition id: unlike a random salt it is stable across task retries, and unlike
    # a row hash it can differ between identical rows.
    salted_df = with_salt_count(df).withColumn(
        _SALT_COL, spark_partition_id() % col(_SALT_COUNT_COL)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        _SALT_COL, explode(sequence(lit(0), col(_SALT_COUNT_COL) - 1))
    )
    return (
        salted_df.drop("#hot", _SALT_COUNT_COL)
        .join(replicated_df.drop("#hot", _SALT_COUNT_COL), [key, _SALT_COL], "left")
        .drop(_SALT_COL)
    )


def salted_semi_join(
    df: DataFrame, other_df: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``. Either side of this semi join may be skewed."""
    keys_df = other_df.select(key).distinct().withColumn("#found", lit(True))
    return (
        salted_left_join(df, keys_df, key, hot_key_rows)
        .filter(col("#found"))
        .drop("#found")
    )


def build_key_filter(
    keys_df: DataFrame, key: str, limit: int = MAX_BROADCAST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Return a pre-filter that drops rows whose key is not in ``keys_df`` ahead of a join or aggregation.

    Small sets of integer ids are pushed down to the scan. Up to ``limit`` keys are broadcast to filter without
    a shuffle. Above that, the filter is a no-op and the downstream step must do the filtering.
    """
    distinct_df = keys_df.select(key).distinct()
    collected_keys = distinct_df.limit(limit + 1).toArrow()
    if len(collected_keys) > limit:
        return lambda df: df
    if len(collected_keys) <= MAX_PUSHDOWN_IDS and isinstance(
        distinct_df.schema[0].dataType, IntegralType
    ):
        ids = ", ".join(map(str, collected_keys[0].drop_null().to_pylist()))
        return lambda df: df.filter(f"{quoted(key)} IN ({ids})" if ids else "false")
    broadcast_df = broadcast(
        keys_df.sparkSession.createDataFrame(collected_keys, distinct_df.schema)
    )
    return lambda df: df.join(broadcast_df, key, "left_semi")


def _estimate_key_counts(df: DataFrame, key: str, hot_key_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    return (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("size"))
    )


def _find_hot_keys(sizes: DataFrame, key: str, hot_key_rows: int) -> DataFrame | None:
    """Return all hot keys with their salt counts, or None if there are none.

    Each hot key has more than ``1 / max_salts`` of all rows, so there are fewer than ``max_salts`` of them.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_parallelism(sizes.sparkSession)
    top_keys = (
        sizes.filter(col("size") > hot_key_rows)
        .select(key, "size")
        .orderBy(desc("size"))
        .take(max_salts)
    )
    if not top_keys:
        return None
    rows_per_salt = max(hot_key_rows, sizes.agg(F.sum("size")).first()[0] / max_salts)
    salt_counts = [(value, math.ceil(size / rows_per_salt)) for value, size in top_keys]
    return create_local_df(
        sizes.sparkSession,
        salt_counts,
        f"`#hot` {sizes.schema[key].dataType.simpleString()}, `{_SALT_COUNT_COL}` int",
    )
