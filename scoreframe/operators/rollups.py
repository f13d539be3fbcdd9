"""Aggregate child rows to one row per key: a count, means, and the share of each category.

Every feature is derived from additive aggregates. This lets hot keys be partially aggregated
before the shuffle, and lets stored totals be updated incrementally without rereading
earlier rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import NumericType, StructType

from scoreframe.functions.columns import double_array
from scoreframe.functions.names import clean_name, deduplicate_names
from scoreframe.functions.sql_text import as_number, quoted, sql_string_literal
from scoreframe.operators.profiling import profile_array
from scoreframe.operators.shaping import (
    melt_array,
    melt_string_columns,
    create_local_df,
)
from scoreframe.runtime import get_shuffle_parallelism

# Maximum number of categories to count inline, with one aggregate each, in the rollup's single shuffle.
MAX_INLINE_SHARES = 128


class AdditiveAggregate(NamedTuple):
    """An aggregate expression whose partial results can be summed, and its output column name."""

    name: str
    aggregate: str
    category: tuple[str, str] | None = None
    """The ``(column, value)`` pair, if the aggregate counts the rows in a category."""


class Measure(NamedTuple):
    """A feature defined as ``total``, divided by ``weight`` if one is set."""

    feature: str
    total: AdditiveAggregate
    weight: AdditiveAggregate | None = None


def count_measure(column: str, feature: str) -> Measure:
    """Build a measure that counts the non-null values of ``column``."""
    return Measure(
        feature, AdditiveAggregate(f"count_{column}", f"count({quoted(column)})")
    )


def mean_measure(column: str, feature: str) -> Measure:
    """Build a measure that averages ``column``, ignoring null and NaN; the mean is null if no values remain."""
    value = as_number(column)
    return Measure(
        feature,
        AdditiveAggregate(f"sum_{column}", f"sum({value})"),
        AdditiveAggregate(f"filled_{column}", f"count({value})"),
    )


def share_measure(column: str, value: str, feature: str) -> Measure:
    """Build a measure for the share of rows where ``column`` equals ``value``; the denominator includes nulls."""
    digest = hashlib.sha256(value.encode()).hexdigest()[:16]
    count_expr = f"count(IF({quoted(column)} = {sql_string_literal(value)}, 1, NULL))"
    return Measure(
        feature,
        AdditiveAggregate(f"rows_{column}_{digest}", count_expr, (column, value)),
        AdditiveAggregate("rows", "count(*)"),
    )


def build_numeric_measures(
    schema: StructType, key: str, child_id_col: str, prefix: str = ""
) -> list[Measure]:
    """Build a count of ``child_id_col`` and a mean of every other non-key numeric column, in schema order."""
    measures = []
    for field in schema:
        if field.name == child_id_col:
            measures.append(count_measure(field.name, prefix + field.name))
        elif field.name != key and isinstance(field.dataType, NumericType):
            measures.append(mean_measure(field.name, prefix + field.name))
    return measures


def build_share_measures(
    categories: Mapping[str, Sequence[str]], prefixes: Mapping[str, str]
) -> list[Measure]:
    """Build a share measure for each value of each categorical column, named as the column's prefix plus the value."""
    return [
        share_measure(column, value, prefixes[column] + value)
        for column, values in categories.items()
        for value in values
    ]


@dataclass(frozen=True)
class FeatureTable:
    """A table with one row per key and one double column per feature.

    Feature names match the source data exactly. Their column names are sanitized and deduplicated.
    """

    rows: DataFrame
    key: str
    features: Sequence[str]

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping from feature name to column name, in feature order."""
        return dict(zip(self.features, _build_column_names(self.key, self.features)))

    def melted(self, *passthrough_cols: str) -> DataFrame:
        """Unpivot to one row per key and feature: the key, ``feature``, ``value`` and ``passthrough_cols``."""
        melted_df = melt_array(
            self.rows,
            [self.key, *passthrough_cols],
            self.values(self.features),
            feature=self.features,
        )
        return melted_df.select(self.key, "feature", "value", *passthrough_cols)

    def values(self, features: Sequence[str]) -> Column:
        """Return ``features`` as an array column. Unknown features default to 0, like the share of an unseen category."""
        return double_array(
            quoted(self.columns[name]) if name in self.columns else "0"
            for name in features
        )

    def profile(self) -> DataFrame:
        """Compute summary statistics for each ``feature`` across all keys; see :func:`profile_array`."""
        labels_df = create_local_df(
            self.rows.sparkSession,
            enumerate(self.features, start=1),
            "position int, feature string",
        )
        return profile_array(self.rows, self.values(self.features), labels_df)


class Rollup:
    """A set of measures to compute per key, deduplicated by feature name (keeping the first)."""

    def __init__(self, key: str, measures: Iterable[Measure]) -> None:
        by_feature: dict[str, Measure] = {}
        for measure in measures:
            by_feature.setdefault(measure.feature, measure)
        self.key = key
        self.features = list(by_feature)
        self.measures = list(by_feature.values())
        self._totals = {
            agg.name: agg
            for measure in self.measures
            for agg in (measure.total, measure.weight)
            if agg
        }

    def summarize(self, df: DataFrame) -> FeatureTable:
        """Aggregate ``df`` into a feature table."""
        return self.finish(self.totals(df))

    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame into totals per key. Rows with a null key are dropped."""
        keyed_df = df.filter(col(self.key).isNotNull())
        category_aggs = [agg for agg in self._totals.values() if agg.category]
        if len(category_aggs) <= MAX_INLINE_SHARES or df.isStreaming:
            return self._aggregated(keyed_df, self._totals.values())
        base_totals_df = self._aggregated(
            keyed_df, [agg for agg in self._totals.values() if not agg.category]
        )
        count_exprs = (
            f"coalesce(get(`#counts`, {index}), 0) AS {quoted(agg.name)}"
            for index, agg in enumerate(category_aggs)
        )
        joined_df = base_totals_df.join(
            self._category_counts(keyed_df, category_aggs).hint("merge"),
            self.key,
            "left",
        )
        return joined_df.selectExpr(*map(quoted, base_totals_df.columns), *count_exprs)

    def add_totals(self, *partial_dfs: DataFrame) -> DataFrame:
        """Sum partial totals per key, including any additional count columns.

        An input may predate some categories; its missing columns count as zero.
        """
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
        )
        total_cols = map(quoted, combined_df.drop(self.key).columns)
        return combined_df.groupBy(self.key).agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in total_cols)
        )

    def finish(self, totals_df: DataFrame, *passthrough_cols: str) -> FeatureTable:
        """Compute features from totals, preserving ``passthrough_cols``."""
        columns = map(quoted, _build_column_names(self.key, self.features))
        feature_exprs = (
            f"{_build_measure_expr(measure)} AS {column}"
            for measure, column in zip(self.measures, columns)
        )
        return FeatureTable(
            totals_df.selectExpr(
                quoted(self.key), *feature_exprs, *map(quoted, passthrough_cols)
            ),
            self.key,
            self.features,
        )

    def _aggregated(
        self, df: DataFrame, aggs: Iterable[AdditiveAggregate]
    ) -> DataFrame:
        return df.groupBy(self.key).agg(
            *(expr(f"{agg.aggregate} AS {quoted(agg.name)}") for agg in aggs)
        )

    def _category_counts(
        self, df: DataFrame, category_aggs: Sequence[AdditiveAggregate]
    ) -> DataFrame:
        """Count only the categories present for each key, then expand the sparse counts into one dense array per key."""
        indexed_categories = [
            (*agg.category, index) for index, agg in enumerate(category_aggs)
        ]
        lookup_df = create_local_df(
            df.sparkSession,
            indexed_categories,
            "column_name string, value string, place int",
        )
        melted_df = melt_string_columns(
            df,
            [self.key],
            sorted({column for column, *_ in indexed_categories}),
            "column_name",
        )
        counts_df = (
            melted_df.join(broadcast(lookup_df), ["column_name", "value"])
            .groupBy(self.key, "place")
            .count()
        )
        # Repartition explicitly so AQE doesn't coalesce partitions: rows are about to get much wider than it estimates.
        grouped = counts_df.repartition(
            get_shuffle_parallelism(df.sparkSession), self.key
        ).groupBy(self.key)
        sparse_df = grouped.agg(
            expr("sort_array(collect_list(struct(place, count))) AS held")
        )
        zero_padding = (
            "array_repeat(0L, one.place - coalesce(get(held, i - 1).place, -1) - 1)"
        )
        dense_counts = expr(
            f"flatten(transform(held, (one, i) -> array_append({zero_padding}, one.count)))"
        )
        return sparse_df.select(self.key, dense_counts.alias("#counts"))


def _build_column_names(key: str, features: Sequence[str]) -> list[str]:
    return deduplicate_names([clean_name(feature) for feature in features], [key])


def _build_measure_expr(measure: Measure) -> str:
    total = f"CAST({quoted(measure.total.name)} AS DOUBLE)"
    return (
        f"try_divide({total}, {quoted(measure.weight.name)})"
        if measure.weight
        else total
    )
