"""Helpers for comparing tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreframe.learning.boosting import BoostingSettings
from scoreframe.learning.validation import Protocol

RUN_TIME = datetime(2025, 4, 1, 6, 30, 45)

FAST_PROTOCOL = Protocol(BoostingSettings(round_limit=20, min_leaf_curvature=5))
"""Fast training config (few boosting rounds, small leaves) for tests that only need a fitted model."""


def to_tuples(table):
    """Convert a Spark DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected):
    """Assert that two tables have the same rows, ignoring order and tolerating floating-point rounding error."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(sql, data_dir):
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def compute_rank_auc(labels, scores):
    """Compute ROC AUC from the rank sum of the positives, using average ranks for ties."""
    labels = pd.Series(list(labels))
    ranks = pd.Series(list(scores)).rank()
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
