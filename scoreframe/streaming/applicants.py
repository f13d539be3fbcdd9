"""Streaming upserts of branch uploads into the table of new applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreframe.operators.shaping import nan_to_null
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICANT_ID
from scoreframe.sources.uploads import (
    FORM_COLUMNS,
    FORM_TYPES,
    get_accepted_forms,
    parse_lines,
    get_rejected_lines,
)
from scoreframe.streaming.arrivals import start_stateless_stream
from scoreframe.streaming.sinks import UpsertTable, append_batch, read_appended_rows

# Lineage columns, in the sort order that determines an applicant's latest form.
_LINEAGE_COLUMN_TYPES = {
    "sent_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}


class CurrentApplicants:
    """Maintains the latest form per applicant. A late-arriving file never overwrites a more recently sent form."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._lines = output / "lines"
        self._table = UpsertTable(
            output / "applicants", APPLICANT_ID, list(_LINEAGE_COLUMN_TYPES)
        )

    def start(
        self,
        uploads: DataFrame,
        initial_applicants: DataFrame | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the upsert query. A new table is seeded with ``initial_applicants``."""
        if initial_applicants is not None and not self._table.exists():
            form_exprs = (
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in FORM_TYPES.items()
            )
            null_lineage_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in _LINEAGE_COLUMN_TYPES.items()
            )
            self._table.upsert(
                nan_to_null(initial_applicants).selectExpr(
                    *form_exprs, *null_lineage_exprs
                )
            )
        return start_stateless_stream(
            uploads, self._take_in, self._output, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the latest forms with their source ``file_id`` and ``line_no``, if any."""
        return self._table.read().select(*FORM_COLUMNS, "file_id", "line_no")

    def quarantine(self) -> DataFrame:
        """Return ``file_id, line_no, text, reason`` for every rejected line."""
        return get_rejected_lines(read_appended_rows(self._lines))

    def _take_in(self, uploads: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            get_accepted_forms(
                append_batch(self._lines, parse_lines(uploads), batch_id)
            )
        )
