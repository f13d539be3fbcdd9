"""CSV I/O: typed reads of raw inputs and round-trip-safe exports."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_count
from pyspark.sql.types import StructType

from scoreframe.functions.csv_lines import NULL_TOKENS
from scoreframe.functions.names import clean_name, find_name_collisions
from scoreframe.functions.numbers import decimal_value, parse_integer_sql, whole_value
from scoreframe.functions.sql_text import quoted
from scoreframe.operators.profiling import compute_table_fingerprint
from scoreframe.operators.shaping import nan_to_null, get_string_columns
from scoreframe.sources.files import HadoopPath
from scoreframe.sources.outputs import VersionedOutput

# Quotes are escaped by doubling, and nothing else is escaped. If unset, charToEscapeQuoteEscaping is NUL.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_STRICT_READ_OPTIONS = {**_DIALECT_OPTIONS, "enforceSchema": False, "mode": "FAILFAST"}
# An explicit line separator preserves carriage returns inside quoted fields.
_EXPORT_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_READ_OPTIONS = {**_STRICT_READ_OPTIONS, "lineSep": "\n", "multiLine": True}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, with sanitized lowercase column names.

    Columns in ``column_types`` are cast to the declared type, and an invalid value fails the job.
    Other types are inferred from a copy of the parsed fields staged in the shared directory.
    ``NA``, ``null`` and the other null tokens become null.

    With ``multiline``, quoted fields may contain line breaks. Files remain splittable
    unless one of them actually contains such a field.
    """
    raw_df = spark.read.options(
        **_STRICT_READ_OPTIONS,
        multiLine=multiline and _has_unbalanced_quotes(spark, path),
    ).csv(path)
    column_names = [clean_name(header).lower() for header in raw_df.columns]
    colliding_headers = [
        header
        for header, has_collision in zip(
            raw_df.columns, find_name_collisions(column_names)
        )
        if has_collision
    ]
    if colliding_headers:
        raise ValueError(
            f"{path} has headers that can't be told apart once cleaned: {colliding_headers}"
        )
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    parsed_df = raw_df.toDF(*column_names).selectExpr(
        *(
            f"IF({field} IN ({null_tokens_sql}), NULL, {field}) AS {field}"
            for field in map(quoted, column_names)
        )
    )
    declared_types = dict(column_types or {})
    undeclared_columns = [name for name in column_names if name not in declared_types]
    if undeclared_columns:
        parsed_df = VersionedOutput(spark).write(parsed_df)
    inferred_types = infer_types(parsed_df, undeclared_columns)
    return parsed_df.selectExpr(
        *(
            _build_strict_cast_expr(name, (declared_types | inferred_types)[name])
            for name in column_names
        )
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each string column."""
    if not columns:
        return {}
    type_ranks = df.selectExpr(
        *(
            f"""max(CASE WHEN {parse_integer_sql(field)} IS NOT NULL THEN 0
                         WHEN {decimal_value(field)} IS NOT NULL THEN 1
                         WHEN {field} IS NOT NULL THEN 2 END)"""
            for field in map(quoted, columns)
        )
    ).first()
    type_by_rank = {0: "bigint", 1: "double", 2: "string", None: "double"}
    return {column: type_by_rank[rank] for column, rank in zip(columns, type_ranks)}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory.

    Nulls, NaNs and empty strings are all written as empty fields. All other values round-trip
    through :func:`read_export` unchanged, including quotes, whitespace and line breaks.
    """
    _normalize_for_export(df).write.options(**_EXPORT_WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`. A header that doesn't match ``schema`` fails the job."""
    return spark.read.schema(schema).options(**_EXPORT_READ_OPTIONS).csv(path)


def publish_csv(df: DataFrame, directory: HadoopPath, name: str) -> DataFrame:
    """Export ``df`` to a staging path, rename it to ``directory/name`` once complete and read it back.

    Published exports are immutable. Republishing the same rows is a no-op, so reruns are
    idempotent. Publishing different rows under an existing name raises ``FileExistsError``.
    """
    target_dir = directory / name
    if not target_dir.exists():
        staging_dir = directory / f"_pending-{uuid.uuid4().hex}"
        write_csv(df, staging_dir.path)
        staging_dir.rename_to(target_dir)
        return read_export(directory.spark, target_dir.path, df.schema)
    published_df = read_export(directory.spark, target_dir.path, df.schema)
    if compute_table_fingerprint(published_df) != compute_table_fingerprint(
        _normalize_for_export(df)
    ):
        raise FileExistsError(
            f"{target_dir.path} already holds other rows; export under another name."
        )
    return published_df


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, which indicates a multiline field."""
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )


def _normalize_for_export(df: DataFrame) -> DataFrame:
    empty_to_null_exprs = {
        name: expr(f"nullif({quoted(name)}, '')") for name in get_string_columns(df)
    }
    return nan_to_null(df).withColumns(empty_to_null_exprs)


def _build_strict_cast_expr(name: str, data_type: str) -> str:
    field = quoted(name)
    if data_type == "string":
        return field
    parsers = {"int": whole_value, "bigint": whole_value, "double": decimal_value}
    value_expr = parsers[data_type](field) if data_type in parsers else field
    error_expr = (
        f"raise_error('Column {name} needs {data_type} values but holds: ' || {field})"
    )
    return f"IF({field} IS NULL, NULL, coalesce(try_cast({value_expr} AS {data_type}), {error_expr})) AS {field}"
