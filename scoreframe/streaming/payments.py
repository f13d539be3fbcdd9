"""Payment features, updated incrementally from the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreframe.plans.history import build_installment_rollup
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICANT_ID
from scoreframe.streaming.arrivals import start_aggregate_stream
from scoreframe.streaming.sinks import AggregateTable


class PaymentFeatures:
    """Computes the batch job's installment features as a stateful streaming aggregation.

    Past payments are never reread, and each micro-batch writes only the applicants it updated.
    """

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._table = AggregateTable(output / "features", APPLICANT_ID)

    def start(
        self,
        payments: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the aggregation query."""
        features = build_installment_rollup(payments.schema).summarize(payments)
        return start_aggregate_stream(
            features.rows,
            self._table.update,
            self._output,
            trigger_interval,
            state_partitions,
        )

    def read(self) -> DataFrame:
        """Return one row of features per applicant."""
        return self._table.read()
