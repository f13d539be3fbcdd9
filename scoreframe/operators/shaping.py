"""Helpers for selecting, cleaning and reshaping columns.

Temporary columns are prefixed with ``#`` throughout the library. Sanitized names can't start with
it, so temporary columns never collide with a feature named after a value in the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from scoreframe.functions.columns import array_literal, double_array
from scoreframe.functions.sql_text import as_number, quoted


def get_numeric_columns(rows: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """List the numeric columns in schema order."""
    return _get_columns_by_type(rows, NumericType, without)


def get_string_columns(rows: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """List the string (categorical) columns in schema order."""
    return _get_columns_by_type(rows, StringType, without)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    float_cols = _get_columns_by_type(rows, (DoubleType, FloatType))
    return rows.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` if a column doesn't exist."""
    unknown_cols = [name for name in columns if name not in rows.columns]
    if unknown_cols:
        raise ValueError(f"Can't drop unknown columns: {', '.join(unknown_cols)}")
    return rows.drop(*columns)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching by name and keeping duplicate rows."""
    return reduce(DataFrame.unionByName, tables)


def melt_array(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Column | str,
    **labels: Sequence[str],
) -> DataFrame:
    """Explode an array into one row per element, with ``id_cols``, one column per label list, and ``value``.

    Unlike ``unpivot``, which generates code for every column, the codegen cost is independent of width.
    """
    exploded_df = rows.select(*id_cols, posexplode(values).alias("#position", "value"))
    label_cols = [
        array_literal(label_values, "string")[col("#position")].alias(name)
        for name, label_values in labels.items()
    ]
    return exploded_df.select(*id_cols, *label_cols, "value")


def melt_numeric_columns(
    rows: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
) -> DataFrame:
    """Unpivot numeric columns into ``variable_col`` and a double ``value``, converting NaN to null."""
    return melt_array(
        rows,
        id_cols,
        double_array(map(as_number, value_cols)),
        **{variable_col: value_cols},
    )


def melt_string_columns(
    rows: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
) -> DataFrame:
    """Unpivot string columns into ``variable_col`` and a string ``value``."""
    values = F.expr(
        f"CAST(array({', '.join(map(quoted, value_cols))}) AS ARRAY<STRING>)"
    )
    return melt_array(rows, id_cols, values, **{variable_col: value_cols})


def add_group_placeholders(
    rows: DataFrame, group_col: str, groups: Sequence[Any]
) -> DataFrame:
    """Add a row of nulls for each of ``groups``, so that empty groups still appear in aggregations."""
    ddl = f"{quoted(group_col)} {rows.schema[group_col].dataType.simpleString()}"
    placeholders_df = create_local_df(
        rows.sparkSession, [(group,) for group in groups], ddl
    )
    return rows.unionByName(placeholders_df, allowMissingColumns=True)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It can't inline through a generator, so wrapping the expression in one prevents re-evaluation.
    """
    return rows.withColumn(name, explode(array(expr)))


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    record_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def _get_columns_by_type(
    rows: DataFrame, data_type: type | tuple[type, ...], without: Sequence[str] = ()
) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, data_type) and field.name not in without
    ]
