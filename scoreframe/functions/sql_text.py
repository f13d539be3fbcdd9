"""SQL string helpers for projections with hundreds of columns.

Every ``Column`` method is a JVM call, which adds up to seconds on a wide table. An expression
written as a SQL string is parsed in a single call.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal for an arbitrary data value.

    The value is hex-encoded so that the parser does not interpret any quotes or ``${...}`` variables
    in it. The optimizer constant-folds it back into a plain string.
    """
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def as_number(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"
