"""Utilities for sanitizing column names and resolving name collisions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Characters removed when sanitizing a feature name, CSV header or JSON key.
INVALID_CHARS_PATTERN = "[^A-Za-z0-9_]+"

# Left and right suffixes for column names that appear on both sides of a join.
JOIN_SUFFIXES = ("_x", "_y")


def clean_name(name: str) -> str:
    """Remove all characters except ASCII letters, digits and underscores."""
    return re.sub(INVALID_CHARS_PATTERN, "", name)


def cleaned(name: Column) -> Column:
    """Apply :func:`clean_name` to the values of a string column."""
    return regexp_replace(name, INVALID_CHARS_PATTERN, "")


def resolve_join_column_names(
    table_columns: Iterable[Sequence[str]], suffixes: tuple[str, str] = JOIN_SUFFIXES
) -> list[str]:
    """Return the output column names for a sequence of joined tables.

    Collisions are resolved one join at a time, so three ``amount`` columns become ``amount_x``,
    ``amount_y`` and ``amount``.
    """
    names: list[str] = []
    for right_names in table_columns:
        overlapping = set(names) & set(right_names)
        names = [
            name + suffix if name in overlapping else name
            for side, suffix in zip((names, right_names), suffixes)
            for name in side
        ]
    return names


def find_name_collisions(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[bool]:
    """Flag names that Spark cannot use as is: empty, or a case-insensitive match of another or reserved name."""
    name_counts = Counter(name.lower() for name in (*names, *reserved))
    return [not name or name_counts[name.lower()] > 1 for name in names]


def deduplicate_names(names: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Add a numeric suffix to colliding names (``Active_1``, ``ACTIVE_2``), leaving the rest unchanged."""
    used_names = {name.lower() for name in (*names, *reserved)}
    result = []
    for name, has_collision in zip(names, find_name_collisions(names, reserved)):
        if has_collision:
            candidates = (f"{name or 'feature'}_{suffix}" for suffix in count(1))
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(unique_name.lower())
            result.append(unique_name)
        else:
            result.append(name)
    return result
