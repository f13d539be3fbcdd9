"""Load and validate the raw tables in an input directory."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreframe.operators.profiling import compute_table_fingerprint
from scoreframe.runtime import map_concurrently
from scoreframe.sources.csv_files import read_csv
from scoreframe.sources.files import HadoopPath
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICATION_TABLES, TableSchema

_PARQUET_SUFFIX = ".parquet"
_SUFFIXES = (_PARQUET_SUFFIX, ".csv", ".csv.gz")


class Inputs:
    """Input tables stored as ``<name>.parquet`` or ``<name>.csv``, each a file or a directory of files.

    A CSV table is parsed once, on first access, and staged as Parquet in the session's shared directory.
    File and column names are case-insensitive. A lender whose exports have different columns can add a
    ``schemas.json`` that overrides attributes of the built-in :class:`TableSchema`, keyed by table name::

        {"previous_application": {"required": ["sk_id_prev", "sk_id_curr"]}}
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = HadoopPath(spark, path)
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = defaultdict(Lock)

    def __getitem__(self, table: TableSchema) -> DataFrame:
        """Return a table, loading it and validating its required columns on first access."""
        with self._opening[table.name]:
            if table.name not in self._opened:
                self._opened[table.name] = self._open(
                    replace(table, **self._schema_changes.get(table.name, {}))
                )
        return self._opened[table.name]

    def open(self, *tables: TableSchema) -> list[DataFrame]:
        """Load several tables, resolving their files and schemas concurrently."""
        return map_concurrently(self.spark, self.__getitem__, tables)

    def applicants(self) -> DataFrame:
        """Union the labelled (``split`` is 'train') and new ('test') applicants."""
        return union_splits(*self.open(*APPLICATION_TABLES))

    def signature(self, *tables: TableSchema) -> str:
        """Fingerprint the file metadata and schema overrides to detect changes without reading the data."""
        files_df = self.spark.read.format("binaryFile").load(
            list(map(self._path_of, tables)), recursiveFileLookup=True
        )
        return repr(
            (compute_table_fingerprint(files_df.drop("content")), self._schema_changes)
        )

    @cached_property
    def _file_names(self) -> dict[str, str]:
        return {name.lower(): name for name in self._folder.names()}

    @cached_property
    def _schema_changes(self) -> dict[str, dict]:
        file_name = self._file_names.get("schemas.json")
        return json.loads(self._folder.read_text(file_name)) if file_name else {}

    def _path_of(self, table: TableSchema) -> str:
        suffix = next(
            (suffix for suffix in _SUFFIXES if table.name + suffix in self._file_names),
            None,
        )
        if suffix is None:
            raise FileNotFoundError(
                f"{self._folder.path} has no {table.name} as Parquet or CSV."
            )
        return (self._folder / self._file_names[table.name + suffix]).path

    def _open(self, table: TableSchema) -> DataFrame:
        path = self._path_of(table)
        if path.lower().endswith(_PARQUET_SUFFIX):
            df = self.spark.read.parquet(path)
            df = df.toDF(*(column.lower() for column in df.columns))
        else:
            df = VersionedOutput(self.spark).write(
                read_csv(self.spark, path, table.types, table.multiline)
            )
        missing_columns = [
            column for column in table.required if column not in df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {table.name} lacks the columns {', '.join(missing_columns)} ({path})."
            )
        return df


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by column name, prepending a ``split`` column. Missing columns become null."""
    return train_df.select(lit("train").alias("split"), "*").unionByName(
        test_df.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )
