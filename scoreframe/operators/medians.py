"""Medians of numeric columns. Null and NaN are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    width_bucket,
)

from scoreframe.functions.columns import array_literal, number
from scoreframe.functions.sql_text import as_number
from scoreframe.operators.running import get_num_ranges, compute_running_totals
from scoreframe.operators.shaping import create_local_df
from scoreframe.runtime import run_concurrently

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
RANK_ERROR = 0.0002

_RESULT_SCHEMA = "column_name string, filled bigint, median double"


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return ``column_name``, the exact value count ``filled`` and an approximate ``median``. No rows are shuffled."""
    counts, quantiles = run_concurrently(
        df.sparkSession,
        df.selectExpr(*(f"count({as_number(column)})" for column in columns)).first,
        lambda: _approximate_quantiles(df, columns, [0.5], rank_error),
    )
    medians = (values[0] if values else None for values in quantiles)
    return create_local_df(
        df.sparkSession, zip(columns, counts, medians), _RESULT_SCHEMA
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, filled, median``, averaging the two middle values when the count is even.

    Spark's ``median`` collects every distinct value in one task. Instead, a first pass bounds each
    median with approximate quantiles, and a second clamps every value to those bounds. This preserves
    the middle ranks while letting partial aggregation collapse almost all rows before the shuffle.
    """
    quantiles = _approximate_quantiles(
        df, columns, [0.5 - 2 * RANK_ERROR, 0.5 + 2 * RANK_ERROR], RANK_ERROR
    )
    bounds_by_column = {
        column: bounds for column, bounds in zip(columns, quantiles) if bounds
    }
    null_medians_df = create_local_df(
        df.sparkSession,
        [(name, 0, None) for name in columns if name not in bounds_by_column],
        _RESULT_SCHEMA,
    )
    return (
        _medians_within_bounds(df, bounds_by_column).unionByName(null_medians_df)
        if bounds_by_column
        else null_medians_df
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of one column, or None if it has no values."""
    return exact_medians(df, [column]).collect()[0]["median"]


def replace_placeholders(
    column: str, placeholders: Sequence[float], replacement: float | None
) -> Column:
    """Cast a column to double and replace placeholder values with ``replacement``. Nulls are preserved."""
    value = number(column)
    return when(value.isin(*placeholders), lit(replacement).cast("double")).otherwise(
        value
    )


def _approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: list[float], rank_error: float
) -> list[list[float]]:
    """Estimate quantiles with ``approxQuantile``, which tree-merges sketches; ``percentile_approx`` would use one task."""
    names = [f"column_{position}" for position in range(len(columns))]
    return (
        df.selectExpr(*map(as_number, columns))
        .toDF(*names)
        .approxQuantile(names, probabilities, rank_error)
    )


def _medians_within_bounds(
    df: DataFrame, bounds_by_column: dict[str, list[float]]
) -> DataFrame:
    position = col("position")
    value = col("value")
    low, high = (
        array_literal(bounds, "double")[position]
        for bounds in zip(*bounds_by_column.values())
    )
    counts_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(as_number, bounds_by_column))})) AS (position, value)"
        )
        .filter(value.isNotNull())
        .groupBy(position, least(greatest(value, low), high).alias("value"))
        .agg(count("*").alias("size"))
    )
    range_id = coalesce(width_bucket(value, low, high, get_num_ranges(df)), lit(0))
    cumulative_df = compute_running_totals(
        counts_df, ["position"], value, range_id, ["size"]
    )
    middle_df = cumulative_df.filter(
        "2 * size_so_far >= size_in_all AND 2 * (size_so_far - size) <= size_in_all"
    )
    return middle_df.groupBy(
        array_literal(list(bounds_by_column), "string")[position].alias("column_name")
    ).agg(F.max("size_in_all").alias("filled"), avg(value).alias("median"))
