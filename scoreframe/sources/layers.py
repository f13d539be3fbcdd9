"""Keyed tables stored incrementally, with one delta layer per output version."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from scoreframe.sources.buckets import BucketSpec
from scoreframe.sources.outputs import OutputVersion

MAX_LAYERS = 12


class LayeredTable:
    """A merge-on-read table of at most ``max_layers`` layers, each with one row per key.

    Appending a layer doesn't read or rewrite earlier layers, so its cost scales with the new rows. Earlier
    layers are compacted into one only when the limit would be exceeded. All layers share the first layer's
    bucket spec, so callers can merge them by key without a shuffle.
    """

    def __init__(self, name: str, key: str, max_layers: int = MAX_LAYERS) -> None:
        if max_layers < 2:
            raise ValueError(f"max_layers must be at least 2, not {max_layers}.")
        self._name = name
        self._key = key
        self._max_layers = max_layers
        self._fact = f"{name}_layers"

    def add(
        self,
        df: DataFrame,
        previous: OutputVersion | None,
        draft: OutputVersion,
        merge_layers: Callable[..., DataFrame],
    ) -> DataFrame:
        """Write ``df`` to ``draft`` as a new layer on top of those in ``previous``, and read it back.

        During compaction, ``merge_layers`` receives the existing layers, oldest first, and merges them into one.
        """
        layer_refs = previous.facts[self._fact] if previous else []
        bucket_spec = (
            previous.buckets[self._name]
            if previous
            else BucketSpec.like_a_shuffle(df.sparkSession, self._key)
        )
        if len(layer_refs) >= self._max_layers:
            compacted_name = f"{self._name}_so_far"
            draft.write(
                merge_layers(*self.layers(previous)),
                compacted_name,
                buckets=bucket_spec,
            )
            layer_refs = [(draft.number, compacted_name)]
        draft.facts[self._fact] = [*layer_refs, (draft.number, self._name)]
        return draft.write(df, self._name, buckets=bucket_spec)

    def layers(self, version: OutputVersion) -> list[DataFrame]:
        """Return the layers as of ``version``, oldest first, ending with the layer that version added."""
        return [
            version.sibling(version_number).read(table_name)
            for version_number, table_name in version.facts[self._fact]
        ]

    def facts(self, version: OutputVersion) -> list[dict[str, Any]]:
        """Return the metadata stored with each layer as of ``version``, oldest first."""
        return [
            version.sibling(version_number).facts
            for version_number, _ in version.facts[self._fact]
        ]
