"""Table-level profiling: shape, missing values, duplicate rows and orphaned keys."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from scoreframe.functions.sql_text import quoted, sql_string_literal
from scoreframe.operators.shaping import nan_to_null, union_tables, get_string_columns
from scoreframe.runtime import get_shuffle_parallelism

MAX_MISSING_SHARE = 0.4

# Approximate upper limit on the number of rows a single task deduplicates.
DISTINCT_ROWS_PER_TASK = 1_000_000

_SAMPLED_ROWS_PER_TASK = 500
_SAMPLED_COPIES_OF_FREQUENT_ROW = 25

_HASH_COL = "#hash"
_WEIGHT_COL = "#weight"


def profile_missing_values(
    df: DataFrame, columns: Sequence[str], max_share: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Return ``column_name, categorical, missing, missing_share, dropped`` in a single scan.

    Null and NaN count as missing. A column is flagged as ``dropped`` if its missing share exceeds ``max_share``.
    """
    string_cols = get_string_columns(df)
    profile_exprs = (
        f"""named_struct('column_name', {sql_string_literal(column)}, 'categorical', {column in string_cols},
                         'missing', count(*) - count({quoted(column)}))"""
        for column in columns
    )
    counts_df = nan_to_null(df).selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles", "count(*) AS size"
    )
    missing_share = try_divide("missing", "size")
    return (
        counts_df.select(inline("profiles"), "size")
        .withColumns(
            {
                "missing_share": missing_share,
                "dropped": coalesce(missing_share > max_share, lit(False)),
            }
        )
        .drop("size")
    )


def profile_array(df: DataFrame, values: Column, labels_df: DataFrame) -> DataFrame:
    """Compute statistics per element of a numeric array and join them to ``labels_df`` on 1-based ``position``.

    Adds ``row_count, filled, min_value, mean_value, max_value`` and ``deviation`` (population standard deviation).
    """
    exploded_df = df.select(posexplode(values).alias("index", "value"))
    stats_df = exploded_df.groupBy(expr("index + 1 AS position")).agg(
        count("*").alias("row_count"),
        count("value").alias("filled"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        stddev_pop("value").alias("deviation"),
    )
    return labels_df.join(stats_df, "position", "left").fillna(
        0, ["row_count", "filled"]
    )


def deduplicate_with_counts(
    df: DataFrame,
    count_col: str = "copies",
    rows_per_task: int = DISTINCT_ROWS_PER_TASK,
) -> DataFrame:
    """Return each distinct row with its occurrence count. NaN is treated as null, and nulls compare equal.

    When most rows are distinct, partial aggregation buffers a task's entire input without shrinking the shuffle.
    Tables with more than ``rows_per_task`` rows are therefore hash-partitioned first, into enough partitions
    to meet that target. Only rows found to be frequent in a small sample are pre-aggregated, which affects the
    query plan but never the counts.
    """
    cleaned_df = nan_to_null(df)
    columns = list(map(quoted, df.columns))
    num_partitions = 1 if df.isStreaming else math.ceil(df.count() / rows_per_task)
    # Maps can't be hashed, and strings that are equal under a collation can hash differently.
    hashable_cols = [
        quoted(column)
        for column, dtype in df.dtypes
        if not re.search("map<| collate ", dtype)
    ]
    if num_partitions <= 1 or not hashable_cols:
        return cleaned_df.groupBy(*columns).agg(count("*").alias(count_col))

    hashed_df = cleaned_df.withColumn(_HASH_COL, F.hash(*hashable_cols))
    sample_counts_df = (
        hashed_df.sample(min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task), seed=0)
        .groupBy(_HASH_COL)
        .count()
    )
    frequent_hashes = [
        row[_HASH_COL]
        for row in sample_counts_df.filter(
            col("count") >= _SAMPLED_COPIES_OF_FREQUENT_ROW
        ).collect()
    ]
    count_expr = count("*")
    if frequent_hashes:
        is_frequent = expr(
            f"{quoted(_HASH_COL)} IN ({', '.join(map(str, frequent_hashes))})"
        )
        preaggregated_df = (
            hashed_df.filter(is_frequent)
            .groupBy(_HASH_COL, *columns)
            .agg(count_expr.alias(_WEIGHT_COL))
        )
        hashed_df = union_tables(
            [
                hashed_df.filter(~is_frequent).withColumn(_WEIGHT_COL, lit(1)),
                preaggregated_df,
            ]
        )
        count_expr = F.sum(_WEIGHT_COL)
    repartitioned_df = hashed_df.repartition(
        max(num_partitions, get_shuffle_parallelism(df.sparkSession)), _HASH_COL
    )
    return (
        repartitioned_df.groupBy(_HASH_COL, *columns)
        .agg(count_expr.alias(count_col))
        .drop(_HASH_COL)
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count, column_count`` for every table."""
    return union_tables(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def audit_keys(
    df: DataFrame, key: str, parent_df: DataFrame | None = None
) -> DataFrame:
    """Return a single-row summary counting duplicate rows, rows with a null ``key`` and orphaned rows.

    A row is an orphan if ``parent_df`` is given and doesn't contain its key. Rows are aggregated
    per key before the join, so hot keys don't skew it.
    """
    key_counts_df = (
        deduplicate_with_counts(df, "#copies")
        .groupBy(key)
        .agg(F.sum("#copies").alias("size"), count("*").alias("distinct_rows"))
    )
    has_key = col(key).isNotNull()
    row_count = col("size")
    is_orphan = lit(False)
    if parent_df is not None:
        key_counts_df = key_counts_df.join(
            parent_df.select(key).distinct().withColumn("known", lit(True)), key, "left"
        )
        is_orphan = has_key & col("known").isNull()
    metrics = {
        "row_count": F.sum(row_count),
        "column_count": lit(len(df.columns)),
        "repeated_rows": F.sum(row_count - col("distinct_rows")),
        "null_key_rows": F.sum(when(~has_key, row_count)),
        "distinct_keys": count(key),
        "max_key_rows": F.max(when(has_key, row_count)),
        "orphan_rows": F.sum(when(is_orphan, row_count)),
    }
    return key_counts_df.agg(
        *(coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items())
    )


def compute_table_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a checksum that is independent of row order and partitioning."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, sorted(df.columns))
    )
    row_count, checksum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38, 0)))"
    ).first()
    return row_count, int(checksum or 0)
