"""The feature contract: the ordered feature list shared by training and all scoring modes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreframe.functions.names import (
    clean_name,
    deduplicate_names,
    find_name_collisions,
    resolve_join_column_names,
)
from scoreframe.functions.sql_text import quoted
from scoreframe.learning.boosting import FEATURES_COL
from scoreframe.operators.shaping import melt_array, create_local_df
from scoreframe.plans.history import COUNT_FEATURES, HistoryFeatures
from scoreframe.sources.schemas import APPLICANT_ID, TARGET

APPLICATION_BLOCK = "application"

_RESERVED_COLUMNS = (APPLICANT_ID, TARGET)


class Feature(NamedTuple):
    """A single model input.

    ``name`` is unique within its block. ``clean_name`` is the key callers use in requests, and
    ``clash`` flags a collision with another name. ``column`` is the feature's unique column name.
    """

    block: str
    name: str
    clean_name: str
    clash: bool
    column: str


class FeatureContract:
    """A model's ordered features, derived from the feature names of each block."""

    def __init__(self, blocks: Mapping[str, Sequence[str]]) -> None:
        self.blocks = {block: list(names) for block, names in blocks.items()}
        sources = [
            (block, name) for block, names in self.blocks.items() for name in names
        ]
        self.clean_names = [
            clean_name(name) for name in resolve_join_column_names(self.blocks.values())
        ]
        self.columns = deduplicate_names(self.clean_names, _RESERVED_COLUMNS)
        name_entries = zip(
            self.clean_names,
            find_name_collisions(self.clean_names, _RESERVED_COLUMNS),
            self.columns,
        )
        self._features = [
            Feature(*source, *name_entry)
            for source, name_entry in zip(sources, name_entries)
        ]

    @classmethod
    def of(cls, fields: Sequence[str], history: HistoryFeatures) -> FeatureContract:
        """Build a contract from the form fields followed by all history features."""
        return cls(
            {APPLICATION_BLOCK: fields}
            | {block: summary.features for block, summary in history.blocks.items()}
        )

    def __iter__(self) -> Iterator[Feature]:
        return iter(self._features)

    def __len__(self) -> int:
        return len(self._features)

    @property
    def request_keys(self) -> list[str | None]:
        """The request key for each feature, or None if an earlier feature already uses that key."""
        first_positions = {
            name: position
            for position, name in reversed(list(enumerate(self.clean_names)))
        }
        return [
            name if first_positions[name] == position else None
            for position, name in enumerate(self.clean_names)
        ]

    def history_counts(self) -> list[Column]:
        """Return each history block's row count from the feature array; null if the applicant is not in the block."""
        count_positions = (
            position
            for position, feature in enumerate(self)
            if COUNT_FEATURES.get(feature.block) == feature.name
        )
        return [col(FEATURES_COL)[position] for position in count_positions]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``position, block, feature, clean_name, clash, column_name``, with 1-based positions."""
        return create_local_df(
            spark,
            [(position, *feature) for position, feature in enumerate(self, start=1)],
            "position int, block string, feature string, clean_name string, clash boolean, column_name string",
        )

    def to_columns(self, prepared_df: DataFrame) -> DataFrame:
        """Expand the feature array into one column per feature, placed after the other columns."""
        passthrough_cols = prepared_df.drop(FEATURES_COL).columns
        feature_cols = map(quoted, deduplicate_names(self.columns, passthrough_cols))
        feature_exprs = (
            f"{quoted(FEATURES_COL)}[{position}] AS {name}"
            for position, name in enumerate(feature_cols)
        )
        return prepared_df.selectExpr(*map(quoted, passthrough_cols), *feature_exprs)

    def from_columns(self, matrix_df: DataFrame) -> DataFrame:
        """Pack the trailing feature columns into an array; the inverse of :meth:`to_columns`."""
        columns = list(map(quoted, matrix_df.columns))
        passthrough_cols = columns[: -len(self)]
        feature_cols = columns[-len(self) :]
        return matrix_df.selectExpr(
            *passthrough_cols,
            f"array({', '.join(feature_cols)}) AS {quoted(FEATURES_COL)}",
        )

    def melted(self, prepared_df: DataFrame) -> DataFrame:
        """Unpivot the feature array to long format: the other columns, then ``block, feature, value``."""
        return melt_array(
            prepared_df,
            prepared_df.drop(FEATURES_COL).columns,
            col(FEATURES_COL),
            block=[feature.block for feature in self],
            feature=[feature.name for feature in self],
        )
