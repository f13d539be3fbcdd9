"""Versioned job outputs that a rerun replaces atomically, without deleting anything.

An output is a directory of numbered versions::

    history/v000001/bureau/part-*.parquet
                   /previous/part-*.parquet
                   /_manifest.json

A version is committed once its manifest exists, and readers use the latest committed version. A
job that fails midway therefore leaves the previous version readable, and tables within a version
are always consistent. Append-only tables, written by incremental loads or micro-batches, use the
same layout, but each version adds rows and the latest manifest lists the versions to read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreframe.runtime import map_concurrently, new_work_dir
from scoreframe.sources.buckets import BucketSpec
from scoreframe.sources.files import HadoopPath

MANIFEST_FILE = "_manifest.json"
DEFAULT_TABLE = "rows"
_VERSION_PATTERN = re.compile(r"v([0-9]+)")


@dataclass
class OutputVersion:
    """A single version of an output: Parquet tables and their metadata."""

    folder: HadoopPath
    facts: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, Any] = field(default_factory=dict)
    buckets: dict[str, BucketSpec] = field(default_factory=dict)

    @classmethod
    def open(cls, folder: HadoopPath) -> OutputVersion:
        """Load the committed version in ``folder`` from its manifest."""
        manifest = json.loads(folder.read_text(MANIFEST_FILE))
        buckets = {
            table: BucketSpec(*spec)
            for table, spec in manifest.pop("buckets", {}).items()
        }
        return cls(folder, **manifest, buckets=buckets)

    def sibling(self, version_number: int) -> OutputVersion:
        """Return the given committed version of the same output, or ``self`` if the number matches."""
        return (
            self
            if version_number == self.number
            else OutputVersion.open(
                self.folder.parent / _format_version_name(version_number)
            )
        )

    def write(
        self,
        rows: DataFrame,
        table: str = DEFAULT_TABLE,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Write a table, optionally partitioned or bucketed, and read it back, which truncates its lineage."""
        if buckets:
            buckets.write(rows, self.folder / table)
            self.buckets[table] = buckets
        else:
            output_df = rows.coalesce(1) if rows.isLocal() else rows
            output_df.write.partitionBy(*partition_by).parquet(self.path_of(table))
        self.schemas[table] = rows.schema.jsonValue()
        return self.read(table)

    def write_all(
        self, tables: Mapping[str, DataFrame], buckets: BucketSpec | None = None
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""

        def write_table(table: str) -> DataFrame:
            return self.write(tables[table], table, buckets=buckets)

        return dict(
            zip(tables, map_concurrently(self.folder.spark, write_table, tables))
        )

    def commit(self, **facts: Any) -> OutputVersion:
        """Write the manifest, making the version visible to readers. ``facts`` must be JSON-serializable."""
        self.facts.update(facts)
        manifest = {
            "facts": self.facts,
            "schemas": self.schemas,
            "buckets": self.buckets,
        }
        self.folder.write_text(MANIFEST_FILE, json.dumps(manifest))
        return self

    def read(self, table: str = DEFAULT_TABLE) -> DataFrame:
        """Read a table from this version."""
        if table in self.buckets:
            return self.buckets[table].read(
                self.folder / table, StructType.fromJson(self.schemas[table])
            )
        return self.read_like(table, [self.path_of(table)])

    def read_like(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` in a single scan, using this version's schema for ``table``."""
        return self.folder.spark.read.schema(
            StructType.fromJson(self.schemas[table])
        ).parquet(*paths)

    @property
    def number(self) -> int:
        """The version number, parsed from the directory name."""
        return int(self.folder.path.rpartition("/v")[2])

    def path_of(self, name: str) -> str:
        """Return the path of a table or other artifact in this version."""
        return (self.folder / name).path


class VersionedOutput:
    """A versioned output location. ``output / "name"`` returns a nested output."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Use ``path``, defaulting to a new directory under the session's shared directory."""
        self.spark = spark
        self.folder = HadoopPath(spark, path or new_work_dir(spark))
        self._known = range(0)

    def __truediv__(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, (self.folder / name).path)

    @property
    def path(self) -> str:
        """The root path of the output."""
        return self.folder.path

    def draft(self) -> OutputVersion:
        """Start the next version. Concurrent writers are not supported."""
        return OutputVersion(self._version_folder(self._numbers().stop))

    def versions(self) -> Iterator[OutputVersion]:
        """Yield the committed versions, newest first."""
        for version_number in reversed(self._numbers()):
            folder = self._version_folder(version_number)
            if (folder / MANIFEST_FILE).exists():
                yield OutputVersion.open(folder)

    def latest(self) -> OutputVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def current(self) -> OutputVersion:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing complete has been written to {self.path}."
            )
        return version

    def committed(self) -> list[OutputVersion]:
        """Return all committed versions, newest first, raising ``FileNotFoundError`` if there are none."""
        return list(self.versions()) or [self.current()]

    def commit_addition(self, version: OutputVersion, **facts: Any) -> None:
        """Commit a version as an append, recording all appended versions as ranges of version numbers."""
        previous = self.latest()
        version_ranges = previous.facts["additions"] if previous else []
        range_start = (
            version_ranges.pop()[0]
            if version_ranges and version_ranges[-1][1] == version.number
            else version.number
        )
        version.commit(
            additions=[*version_ranges, [range_start, version.number + 1]], **facts
        )

    def read_additions(self, table: str = DEFAULT_TABLE) -> DataFrame:
        """Read a table across all appended versions in a single scan, using only the latest manifest."""
        latest = self.current()
        version_numbers = (
            number for bounds in latest.facts["additions"] for number in range(*bounds)
        )
        return latest.read_like(
            table, [self.path_in(number, table) for number in version_numbers]
        )

    def path_in(self, version_number: int, table: str = DEFAULT_TABLE) -> str:
        """Return the path of a table in the given version."""
        return (self._version_folder(version_number) / table).path

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **facts: Any
    ) -> DataFrame:
        """Replace the output with a single table and read it back."""
        version = self.draft()
        stored_df = version.write(rows, partition_by=partition_by)
        version.commit(**facts)
        return stored_df

    def write_all(
        self, tables: Mapping[str, DataFrame], **facts: Any
    ) -> dict[str, DataFrame]:
        """Replace the output with multiple tables and read them back."""
        version = self.draft()
        stored_tables = version.write_all(tables)
        version.commit(**facts)
        return stored_tables

    def read(self, table: str = DEFAULT_TABLE) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.current().read(table)

    def _numbers(self) -> range:
        """List version numbers once, then only probe for new ones, since a stream adds a version per batch."""
        if not self._known:
            version_numbers = [
                int(match[1])
                for match in map(_VERSION_PATTERN.fullmatch, self.folder.names())
                if match
            ]
            self._known = range(
                min(version_numbers, default=1), max(version_numbers, default=0) + 1
            )
        while self._version_folder(self._known.stop).exists():
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def _version_folder(self, version_number: int) -> HadoopPath:
        return self.folder / _format_version_name(version_number)


def _format_version_name(version_number: int) -> str:
    return f"v{version_number:06d}"
