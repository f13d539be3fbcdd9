"""Incremental ingestion of uploaded forms into a typed table, with a quarantine for rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreframe.runtime import run_concurrently
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.uploads import (
    get_accepted_forms,
    parse_lines,
    get_rejected_lines,
)


class UploadedFormStore:
    """Append-only form store. Each load adds a version of ``output`` with its file ids and per-line parse results."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output

    def load(self, uploads_df: DataFrame) -> UploadedFormStore:
        """Atomically append the files whose ``file_id`` has not been loaded yet."""
        if self._output.latest():
            uploads_df = uploads_df.join(
                self._output.read_additions("files"), "file_id", "left_anti"
            )
            if uploads_df.isEmpty():
                return self
        version = self._output.draft()
        run_concurrently(
            self._output.spark,
            lambda: version.write(parse_lines(uploads_df), "lines"),
            lambda: version.write(uploads_df.select("file_id"), "files"),
        )
        self._output.commit_addition(version)
        return self

    def forms(self) -> DataFrame:
        """Return ``file_id, line_no`` and the form fields for every accepted line."""
        return get_accepted_forms(self._lines()).drop("sent_at")

    def quarantine(self) -> DataFrame:
        """Return ``file_id, line_no, text, reason`` for every rejected line."""
        return get_rejected_lines(self._lines())

    def _lines(self) -> DataFrame:
        return self._output.read_additions("lines")
