"""Strict parsing of numbers from strings.

A valid number is decimal, with an optional sign, exponent and surrounding spaces. Spark's built-in casts
are too lenient for validation (``1d`` and ``Infinity`` parse as doubles) and too strict for hand-edited
files (``7.0`` does not parse as an integer).
"""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from scoreframe.functions.sql_text import sql_string_literal

DECIMAL_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
INTEGER_PATTERN = r" *[+-]?\d+ *"
_SIGNIFICANT_DIGITS_PATTERN = r"\A[^1-9eE]*+(\d*[1-9])?"


def whole_number(text: str) -> int | None:
    """Parse ``text``, in any decimal notation, as a 64-bit integer. Return None if it is not one."""
    if not re.fullmatch(DECIMAL_PATTERN, text, re.ASCII):
        return None
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def decimal_value(text: str) -> str:
    """Return SQL that parses the SQL expression ``text`` as a double, or null if invalid."""
    return f"IF({_full_match_sql(text, DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer in plain digits, or null if invalid."""
    return f"IF({_full_match_sql(text, INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def whole_value(text: str) -> str:
    """Return the SQL equivalent of :func:`whole_number`: ``7``, ``7.0`` and ``0.7e1`` all parse as 7.

    A number is integral if rounding preserves all its significant digits. This check stays exact
    where a double would lose precision.
    """
    rounded = f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"""CASE
        WHEN {_full_match_sql(text, INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT)
        WHEN NOT {_full_match_sql(text, DECIMAL_PATTERN)} THEN NULL
        WHEN {_significant_digits_sql(text)} = '' THEN 0
        WHEN abs(try_cast({text} AS DOUBLE)) NOT BETWEEN 1 AND 1e19 THEN NULL
        WHEN {_significant_digits_sql(text)} = {_significant_digits_sql(f"string({rounded})")} THEN {rounded}
    END"""


def _full_match_sql(text: str, pattern: str) -> str:
    anchored_pattern = sql_string_literal(rf"\A{pattern}\z")
    return f"({text} RLIKE {anchored_pattern})"


def _significant_digits_sql(text: str) -> str:
    return f"regexp_extract(replace({text}, '.', ''), {sql_string_literal(_SIGNIFICANT_DIGITS_PATTERN)}, 1)"
