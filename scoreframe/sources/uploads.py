"""Parsing of branch uploads, where each row holds a CSV file of application forms with its own header.

Spark's CSV reader requires the same header in all files, so these are split and cast with column expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from scoreframe.functions.columns import array_literal
from scoreframe.functions.csv_lines import missing_to_null, split_fields
from scoreframe.functions.names import cleaned
from scoreframe.functions.numbers import decimal_value, parse_integer_sql, whole_value
from scoreframe.operators.shaping import with_column_evaluated_once
from scoreframe.sources.schemas import APPLICANT_ID, APPLICATION_TEST

FORM_TYPES = APPLICATION_TEST.types
FORM_COLUMNS = list(FORM_TYPES)

OUTCOME_COL = "outcome"
ACCEPTED = "accepted"
REJECTION_REASONS = ("bad_shape", "bad_number", "no_id")

LINES_PER_BLOCK = 500

_PARSERS_BY_TYPE = {"bigint": whole_value, "double": decimal_value, "string": str}


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse each non-empty data line into the form schema and add its validation ``outcome``.

    The outcome is the first match among 'bad_shape' (unbalanced quotes, or a field count that differs
    from the header's), 'bad_number', 'no_id' and 'accepted'. Rejected lines keep their raw ``text``.
    """
    positions = transform(
        array_literal(FORM_COLUMNS, "string"),
        lambda name: array_position("header", name),
    )
    lines = _split_lines_into_fields(
        _with_header(uploads).withColumn("positions", positions.cast("array<int>"))
    )
    ordered_fields = transform(
        "positions", lambda position: get("fields", position - 1)
    )
    lines = with_column_evaluated_once(lines, "form", ordered_fields)

    raw_exprs = {column: f"form[{index}]" for index, column in enumerate(FORM_COLUMNS)}
    typed_exprs = (
        f"{_PARSERS_BY_TYPE[FORM_TYPES[column]](raw_expr)} AS {column}"
        for column, raw_expr in raw_exprs.items()
    )
    typed_df = lines.selectExpr("*", *typed_exprs)
    has_invalid_number = " OR ".join(
        f"({column} IS NULL AND {raw_expr} IS NOT NULL)"
        for column, raw_expr in raw_exprs.items()
        if FORM_TYPES[column] != "string"
    )
    rejection_conditions = (
        "fields IS NULL",
        has_invalid_number,
        f"{APPLICANT_ID} IS NULL",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in zip(rejection_conditions, REJECTION_REASONS)
    )
    return typed_df.withColumn(
        OUTCOME_COL, expr(f"CASE {when_clauses} ELSE '{ACCEPTED}' END")
    ).select(
        "file_id",
        "sent_at",
        "line_no",
        *FORM_COLUMNS,
        when(col(OUTCOME_COL) != ACCEPTED, col("text")).alias("text"),
        OUTCOME_COL,
    )


def get_accepted_forms(lines: DataFrame) -> DataFrame:
    """Return ``file_id, sent_at, line_no`` and the form columns for accepted lines."""
    return lines.filter(col(OUTCOME_COL) == ACCEPTED).drop("text", OUTCOME_COL)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, text, reason`` for rejected lines."""
    return lines.filter(col(OUTCOME_COL) != ACCEPTED).select(
        "file_id", "line_no", "text", col(OUTCOME_COL).alias("reason")
    )


def build_validation_report(uploads: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and list its missing and extra columns."""
    outcomes = [ACCEPTED, *REJECTION_REASONS]
    counts = (
        parse_lines(uploads)
        .groupBy("file_id")
        .agg(
            *(
                count_if(col(OUTCOME_COL) == outcome).alias(outcome)
                for outcome in outcomes
            )
        )
    )
    expected_columns = array_literal(FORM_COLUMNS, "string")
    header = col("header")
    header_diffs = _with_header(uploads).select(
        "file_id",
        array_join(sort_array(array_except(expected_columns, header)), ",").alias(
            "absent_columns"
        ),
        array_join(sort_array(array_except(header, expected_columns)), ",").alias(
            "extra_columns"
        ),
    )
    report = header_diffs.join(counts, "file_id", "left").fillna(0, outcomes)
    return report.select("file_id", *outcomes, "absent_columns", "extra_columns")


def infer_upload_types(uploads: DataFrame) -> DataFrame:
    """Infer each file's schema independently and aggregate the results by column and type.

    Returns ``column_name, inferred_type, files, fields, missing``. A single missing value widens an
    integer column to 'double', and a single non-numeric value widens a numeric column to 'string'.
    """
    cells = (
        _split_lines_into_fields(_with_header(uploads))
        .selectExpr("file_id", "header", "posexplode(fields) AS (position, field)")
        .filter("array_position(header, header[position]) = position + 1")
    )
    type_rank = f"""CASE WHEN {parse_integer_sql("field")} IS NOT NULL THEN 0
                     WHEN field IS NULL OR {decimal_value("field")} IS NOT NULL THEN 1 ELSE 2 END"""
    types_per_file = cells.groupBy(
        "file_id", expr("header[position] AS column_name")
    ).agg(
        expr(f"array('bigint', 'double', 'string')[max({type_rank})] AS inferred_type"),
        count("*").alias("fields"),
        count_if(col("field").isNull()).alias("missing"),
    )
    return types_per_file.groupBy("column_name", "inferred_type").agg(
        count("*").alias("files"),
        F.sum("fields").alias("fields"),
        F.sum("missing").alias("missing"),
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add each file's sanitized, lowercase header names. Unbalanced quotes are stripped like any invalid character."""
    first_line = substring_index(coalesce("content", lit("")), "\n", 1)
    files = with_column_evaluated_once(
        uploads, "header", translate(first_line, ascii_uppercase, ascii_lowercase)
    )
    column_names = coalesce(split_fields(col("header")), split("header", ","))
    return with_column_evaluated_once(files, "header", transform(column_names, cleaned))


def _split_lines_into_fields(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty data line, with null ``fields`` for malformed lines.

    Lines are repartitioned in blocks before the expensive parsing, so one large file doesn't cause skew.
    """
    raw_lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    lines = (
        files.select(
            "*",
            size("header").alias("width"),
            posexplode(raw_lines).alias("line_no", "text"),
        )
        .drop("content")
        .filter("line_no > 0 AND text != ''")
        .withColumn("line_no", col("line_no") + 1)
        .repartition("file_id", expr(f"line_no DIV {LINES_PER_BLOCK}"))
    )
    split_df = with_column_evaluated_once(lines, "split", split_fields(col("text")))
    fields = when(size("split") == col("width"), transform("split", missing_to_null))
    return with_column_evaluated_once(split_df, "fields", fields)
