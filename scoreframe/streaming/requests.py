"""Streaming jobs for scoring requests.

Each job stores its results and checkpoint under one output. Restarting on that output resumes
from the checkpoint without losing or duplicating rows. Late-arriving requests are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from scoreframe.operators.joins import build_key_filter, salted_left_join
from scoreframe.operators.rollups import FeatureTable
from scoreframe.plans.model import RiskModel
from scoreframe.plans.serving import RESPONSE_SCHEMA, score_requests
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.requests import (
    STATUS_MALFORMED,
    STATUS_NO_ID,
    STATUS_OK,
    filter_valid_requests,
    parse_requests,
)
from scoreframe.streaming.arrivals import (
    start,
    start_stateless_stream,
    start_aggregate_stream,
)
from scoreframe.streaming.sinks import (
    AggregateTable,
    UpsertTable,
    append_batch,
    read_appended_rows,
)


class ResponseStream:
    """Writes exactly one response per delivery, as JSON Lines. An invalid payload never fails the query."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._path = (output / "answers").path

    def start(
        self, requests: DataFrame, model: RiskModel, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the response query."""
        writer = score_requests(requests, model).writeStream.format("json")
        return start(
            writer.options(path=self._path, ignoreNullFields=False),
            self._output,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return ``request_id, status, customer_id, score``, plus ``payload`` for rejected requests."""
        return self._output.spark.read.schema(RESPONSE_SCHEMA).json(self._path)


class LatestScores:
    """Maintains each customer's latest score by ``sent_at``, breaking ties by highest request id."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._table = UpsertTable(
            output / "scores", "customer_id", ["sent_at", "request_id"]
        )

    def start(
        self, requests: DataFrame, model: RiskModel, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the scoring query."""
        responses = filter_valid_requests(score_requests(requests, model, "sent_at"))
        scores = responses.select("customer_id", "request_id", "sent_at", "score")
        return start_stateless_stream(
            scores,
            lambda batch_df, _: self._table.upsert(batch_df),
            self._output,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return ``customer_id, request_id, sent_at, score``."""
        return self._table.read()


class HourlyTraffic:
    """Counts requests and failures per clock hour, deduplicated by request id.

    Duplicates can arrive arbitrarily late, so there is no watermark and every request id stays in state.
    """

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._table = AggregateTable(output / "traffic", "hour_start")

    def start(
        self,
        requests: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the aggregation query."""
        # date_trunc would convert through the session time zone and lose the hour skipped by daylight saving time.
        hour_start = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"
        counts = (
            parse_requests(requests)
            .selectExpr("request_id", f"{hour_start} AS hour_start", "status")
            .transform(_deduplicate_within_batches)
            .dropDuplicates(["request_id"])
            .groupBy("hour_start")
            .agg(
                count("*").alias("requests"),
                *(
                    count_if(col("status") == status).alias(status)
                    for status in (STATUS_OK, STATUS_MALFORMED, STATUS_NO_ID)
                ),
            )
        )
        return start_aggregate_stream(
            counts, self._table.update, self._output, trigger_interval, state_partitions
        )

    def read(self) -> DataFrame:
        """Return ``hour_start, requests, ok, malformed, no_id``."""
        return self._table.read()


class EnrichedRequests:
    """Enriches each request with the customer's stored history features."""

    def __init__(self, output: VersionedOutput) -> None:
        self._output = output
        self._enriched = output / "enriched"

    def start(
        self,
        requests: DataFrame,
        features: FeatureTable,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the enrichment query. Materialize ``features`` first, as every micro-batch reads it."""
        customer_features = features.rows.withColumnRenamed(features.key, "customer_id")

        def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                batch_features = customer_features.transform(
                    build_key_filter(batch_df, "customer_id")
                )
                enriched_df = salted_left_join(
                    batch_df, batch_features, "customer_id"
                ).select(*batch_df.columns, *features.columns.values())
                append_batch(self._enriched, enriched_df, batch_id)
            finally:
                batch_df.unpersist()

        valid_requests = filter_valid_requests(parse_requests(requests)).select(
            "request_id", "customer_id"
        )
        return start_stateless_stream(
            valid_requests, enrich_batch, self._output, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return ``request_id, customer_id`` and the features, which are null for customers without history."""
        return read_appended_rows(self._enriched)


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated request would overload one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
