"""One-hot encoding, with one 0/1 indicator column per observed category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from scoreframe.functions.names import clean_name, deduplicate_names
from scoreframe.functions.sql_text import quoted, sql_string_literal
from scoreframe.operators.shaping import melt_string_columns

MAX_INDICATORS = 10_000


@dataclass(frozen=True)
class Indicator:
    """A one-hot ``column`` that is 1 where the ``source`` column equals ``value``."""

    column: str
    source: str
    value: str


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, row_count`` for each distinct non-null value of the string ``columns``."""
    values_df = melt_string_columns(df, [], columns, "column_name").filter(
        col("value").isNotNull()
    )
    return values_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def build_vocabulary(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code-point order.

    Each value becomes a one-hot column. More than ``limit`` values in total suggests that free text
    was treated as categorical, so this raises ``ValueError`` instead of truncating.
    """
    if not columns:
        return {}
    categories = (
        count_categories(df, columns).select("column_name", "value").take(limit + 1)
    )
    if len(categories) > limit:
        raise ValueError(
            f"{', '.join(columns)} hold over {limit} different values, too many for a column each. "
            "Drop the columns that are free text."
        )
    return {
        column: sorted(value for name, value in categories if name == column)
        for column in columns
    }


def one_hot_encode(
    df: DataFrame, prefixes: Mapping[str, str]
) -> tuple[DataFrame, list[Indicator]]:
    """One-hot encode the columns in ``prefixes``, naming each indicator by its prefix and value.

    No category is dropped, and nulls encode as all zeros. Also returns each added column's metadata.
    """
    categories = [
        (source, value)
        for source, values in build_vocabulary(df, list(prefixes)).items()
        for value in values
    ]
    names = deduplicate_names(
        [clean_name(prefixes[source] + value) for source, value in categories],
        df.columns,
    )
    indicators = [
        Indicator(name, *category) for name, category in zip(names, categories)
    ]
    indicator_exprs = (
        f"CAST({quoted(indicator.source)} <=> {sql_string_literal(indicator.value)} AS TINYINT) AS {quoted(indicator.column)}"
        for indicator in indicators
    )
    return df.selectExpr("*", *indicator_exprs), indicators
