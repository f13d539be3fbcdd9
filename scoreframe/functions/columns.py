"""Small column expressions shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    expr,
    format_string,
    from_json,
    get,
    lit,
    try_divide,
    when,
)

from scoreframe.functions.sql_text import as_number


def number(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(as_number(col_name))


def double_array(expressions: Iterable[str]) -> Column:
    """Combine zero or more SQL expressions into an array of doubles."""
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal from ``values``, passing them to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Count the ascending ``edges`` at or below ``value`` using binary search. Null maps to 0."""
    if not edges:
        return lit(0)
    edges_array = array_literal(edges, "double")
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(edges).bit_length()))], "int"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(edges_array, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``12.50%``, rounding half to even."""
    return format_string(
        "%.2f%%", bround(divide_or_zero(numerator * 100, denominator), 2)
    )
