"""Parsing of CSV lines whose field count and order are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# CSV field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_CSV_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes. Return null if the quotes are unbalanced."""
    quote_count = length(line) - length(replace(line, lit('"')))
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, transform(raw_fields, _unquote)
    )


def missing_to_null(field: Column) -> Column:
    """Replace ``NULL_TOKENS`` with null, leaving other values unchanged."""
    return when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
