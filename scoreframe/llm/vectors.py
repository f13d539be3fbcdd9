"""Input validation shared by the vector operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, when

from scoreframe.llm.text import column


def finite_vector_or_null(name: str) -> Column:
    """Return a vector in double precision, or null if it or any component is null, NaN or infinite."""
    values = column(name).cast("array<double>")
    return when(forall(values, lambda value: F.abs(value) < float("inf")), values)
