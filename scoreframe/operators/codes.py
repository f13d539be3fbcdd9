"""Label encoding of categorical columns, with integer codes assigned in order of first appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
)

from scoreframe.functions.columns import array_literal
from scoreframe.functions.sql_text import quoted
from scoreframe.operators.joins import salted_left_join
from scoreframe.operators.running import add_row_numbers
from scoreframe.operators.shaping import melt_string_columns
from scoreframe.runtime import checkpoint_df

UNSEEN_CODE = -1
MAX_INLINE_CODES = 256


def fit_label_encoding(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return ``column_name, code, value, first_id, row_count`` for each distinct value of the string ``columns``.

    DataFrames are unordered, so a value's first appearance is its minimum ``order_col``.
    Null is encoded as its own category.
    """
    grouped = melt_string_columns(df, [order_col], columns, "column_name").groupBy(
        "column_name", "value"
    )
    categories_df = grouped.agg(
        F.min(order_col).alias("first_id"), count("*").alias("row_count")
    )
    return checkpoint_df(
        add_row_numbers(categories_df, ["column_name"], ["first_id", "value"], "code")
    )


def compare_label_encodings(codes_df: DataFrame, saved_df: DataFrame) -> DataFrame:
    """Compare ``codes_df`` with a saved encoding, adding ``saved_code`` (-1 if missing) and an ``agrees`` flag."""
    join_key = struct("column_name", "value").alias("#level")
    joined_df = codes_df.select("*", join_key).join(
        saved_df.select(join_key, col("code").alias("saved_code")), "#level", "left"
    )
    return joined_df.fillna(UNSEEN_CODE, ["saved_code"]).selectExpr(
        "column_name",
        "code",
        "value",
        "saved_code",
        "code = saved_code AS agrees",
        "row_count",
    )


def encode(
    df: DataFrame,
    codes_df: DataFrame,
    columns: Sequence[str],
    inline_limit: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Replace ``columns`` with their codes from :func:`fit_label_encoding`, using -1 for unseen values.

    Columns with up to ``inline_limit`` distinct values are encoded with an inline expression.
    Higher-cardinality columns use a join.
    """
    values_by_column: dict[str, dict[int, str | None]] = {
        column: {} for column in columns
    }
    first_codes_df = codes_df.filter(
        col("column_name").isin(*columns) & (col("code") <= inline_limit)
    )
    for column, code, value in first_codes_df.select(
        "column_name", "code", "value"
    ).collect():
        values_by_column[column][code] = value
    inline_exprs = {
        column: _encode_inline(column, [values[code] for code in sorted(values)])
        for column, values in values_by_column.items()
        if len(values) <= inline_limit
    }
    for column in columns:
        if column not in inline_exprs:
            df = _encode_with_join(df, codes_df, column)
    return df.withColumns(inline_exprs)


def _cast_to_string(column: str) -> Column:
    return expr(f"CAST({quoted(column)} AS STRING)")


def _encode_inline(column: str, values: list[str | None]) -> Column:
    null_code = values.index(None) if None in values else UNSEEN_CODE
    code = array_position(array_literal(values, "string"), _cast_to_string(column)) - 1
    return coalesce(code.cast("int"), lit(null_code))


def _encode_with_join(df: DataFrame, codes_df: DataFrame, column: str) -> DataFrame:
    def to_null_safe_key(value: Column) -> Column:
        return coalesce(concat(lit("="), value), lit("null")).alias("#value")

    column_codes_df = codes_df.filter(col("column_name") == column)
    lookup_df = column_codes_df.select(
        to_null_safe_key(col("value")), col("code").alias("#code")
    )
    joined_df = salted_left_join(
        df.select("*", to_null_safe_key(_cast_to_string(column))), lookup_df, "#value"
    )
    return joined_df.withColumn(column, coalesce("#code", lit(UNSEEN_CODE))).drop(
        "#value", "#code"
    )
