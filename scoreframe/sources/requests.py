"""Shuffle-free parsing of JSON scoring requests, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from scoreframe.functions.payloads import (
    PayloadExtractor,
    key_count_extractor,
    parse_payloads,
)
from scoreframe.operators.shaping import with_column_evaluated_once
from scoreframe.sources.schemas import APPLICANT_ID

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"
STATUS_NO_ID = "no_id"


def parse_requests(
    requests: DataFrame,
    output_col: str = "key_count",
    extractor: PayloadExtractor | None = None,
) -> DataFrame:
    """Add ``status``, ``customer_id`` and ``output_col``, the extractor's result (by default, the key count).

    The status is 'malformed' if ``payload`` is not exactly one JSON object, and 'no_id' if the
    applicant id is missing or not a 64-bit integer (``7``, ``7.0`` and ``"7"`` are all valid).
    """
    parsed_df = with_column_evaluated_once(
        requests,
        "#read",
        parse_payloads(
            col("payload"), APPLICANT_ID, extractor or key_count_extractor()
        ),
    )
    parsed_col = col("#read")
    status = (
        when(parsed_col.isNull(), STATUS_MALFORMED)
        .when(parsed_col["id"].isNull(), STATUS_NO_ID)
        .otherwise(STATUS_OK)
    )
    return parsed_df.withColumns(
        {
            "status": status,
            "customer_id": parsed_col["id"],
            output_col: parsed_col["extracted"],
        }
    ).drop("#read")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests so each is parsed only once, adding a ``deliveries`` count."""
    return requests.groupBy("request_id", "payload").agg(count("*").alias("deliveries"))


def filter_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Keep the requests that can be scored."""
    return parsed_df.filter(col("status") == STATUS_OK)


def rejected_payload() -> Column:
    """Return the payload for rejected requests and null for valid ones."""
    return when(col("status") != STATUS_OK, col("payload")).alias("payload")
