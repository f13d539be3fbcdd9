"""Running totals and row numbers over groups too large for one task.

A window over a whole group sorts it in a single task. These operators split the group into
contiguous ranges instead. Ranges are aggregated in parallel, and only one row per range is sent
to a single task to compute each range's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from scoreframe.runtime import checkpoint_df, get_shuffle_parallelism

RANGES_PER_TASK = 4

_CHUNK_COL = "#piece"
_RANGE_COL = "#range"


def get_num_ranges(df: DataFrame) -> int:
    """Return the number of ranges needed to give each shuffle task ``RANGES_PER_TASK`` on average."""
    return RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession)


def compute_quantile_boundaries(df: DataFrame, value: Column) -> list[float]:
    """Return ascending boundaries that split ``value`` into ranges with roughly equal row counts."""
    num_ranges = get_num_ranges(df)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        set(
            df.select(value.alias("value")).approxQuantile(
                "value", probabilities, 0.25 / num_ranges
            )
        )
    )


def compute_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    range_id: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals of ``value_cols`` per group, ordered by ``sort_key`` ascending with nulls last.

    ``sort_key`` must be unique within a group, and ``range_id`` must be non-decreasing in that order.
    Each value column ``a`` produces three columns: ``a_so_far`` (including the current row),
    ``a_in_all`` (the group total) and ``a_next`` (the next row's value).
    """
    chunked_df = df.withColumn(
        _CHUNK_COL, struct(range_id.alias(_RANGE_COL), *group_cols)
    )
    # min_by ignores a null sort key, which comes first only when it is the sole row in its chunk.
    first_values = (
        coalesce(min_by(column, sort_key), F.sum(column)).alias(column)
        for column in value_cols
    )
    chunk_totals_df = chunked_df.groupBy(_CHUNK_COL).agg(
        *(F.sum(column).alias(column) for column in value_cols),
        struct(*first_values).alias("#first"),
    )
    group_window = Window.partitionBy(
        *(col(_CHUNK_COL)[name] for name in group_cols)
    ).orderBy(col(_CHUNK_COL)[_RANGE_COL])
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_context_df = chunk_totals_df.select(
        _CHUNK_COL,
        _sum_over_window(value_cols, preceding_window).alias("#before"),
        _sum_over_window(value_cols, full_window).alias("#whole"),
        lead("#first").over(group_window).alias("#after"),
    )

    chunk_window = Window.partitionBy(_CHUNK_COL).orderBy(sort_key.asc_nulls_last())
    local_totals_df = chunked_df.withColumns(
        {
            "#so_far": _sum_over_window(
                value_cols, chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "#next": lead(struct(*value_cols)).over(chunk_window),
        }
    )
    total_exprs = []
    for column in value_cols:
        total_exprs += [
            f"`#so_far`.{column} + coalesce(`#before`.{column}, 0) AS {column}_so_far",
            f"`#whole`.{column} AS {column}_in_all",
            f"coalesce(`#next`, `#after`).{column} AS {column}_next",
        ]
    return local_totals_df.join(chunk_context_df, _CHUNK_COL).select(
        *df.columns, *map(expr, total_exprs)
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by ``order_cols``, as the int column ``output_col``.

    The output has ``group_cols``, then ``output_col``, then the remaining columns.
    """
    other_cols = df.drop(*group_cols).columns
    # Range boundaries come from a sample, so checkpoint to keep them stable across the two reads.
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE_COL, spark_partition_id()
        )
    )
    totals_df = compute_running_totals(
        partitioned_df.withColumn(output_col, lit(1)),
        group_cols,
        struct(*order_cols),
        col(_RANGE_COL),
        [output_col],
    )
    return totals_df.select(
        *group_cols,
        (col(f"{output_col}_so_far") - 1).cast("int").alias(output_col),
        *other_cols,
    )


def _sum_over_window(value_cols: Sequence[str], window: Window) -> Column:
    return struct(*(F.sum(column).over(window).alias(column) for column in value_cols))
