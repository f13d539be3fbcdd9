"""Batch queries over JSON scoring requests. See :mod:`scoreframe.streaming.requests` for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreframe.learning.validation import Protocol
from scoreframe.operators.shaping import get_string_columns
from scoreframe.plans import serving
from scoreframe.plans.history import HISTORY_DIR
from scoreframe.plans.model import MODEL_DIR, RiskModel
from scoreframe.plans.training import (
    TrainingSet,
    infer_feature_contract,
    train_scoring_model,
)
from scoreframe.queries.matrices import category_codes
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICATION_TRAIN, SCORING_REQUESTS


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the customer ID of each distinct request and quarantine requests that can't be scored."""
    requests_df = Inputs(spark, data_dir)[SCORING_REQUESTS]
    validation_df = serving.validate_requests(
        requests_df, VersionedOutput(spark, output_dir) / "request_verdicts"
    )
    return validation_df.select(
        "request_id", "deliveries", "status", "customer_id", "key_count"
    )


def request_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are present, null or absent in requests, and which payload keys the model ignores."""
    inputs = Inputs(spark, data_dir)
    return serving.compute_key_coverage(
        inputs[SCORING_REQUESTS], infer_feature_contract(inputs)
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each request with the model's features: keep numbers, default other values to 0 and drop extra keys."""
    inputs = Inputs(spark, data_dir)
    return serving.melt_request_features(
        inputs[SCORING_REQUESTS], infer_feature_contract(inputs)
    )


def request_category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the category labels in requests with the saved codes, so callers don't need to know the encoding."""
    inputs = Inputs(spark, data_dir)
    codes_df = category_codes(spark, data_dir, output_dir)
    return serving.encode_request_categories(
        inputs[SCORING_REQUESTS],
        codes_df,
        get_string_columns(inputs[APPLICATION_TRAIN]),
    )


def answer_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str,
    output_dir: str | None = None,
    as_trained: bool = False,
) -> DataFrame:
    """Write a JSON response for each request, including redeliveries, using the model saved in ``trained_dir``.

    Strings and missing values default to 0. With ``as_trained``, they are handled as they were in training.
    """
    model = RiskModel.load(VersionedOutput(spark, trained_dir) / MODEL_DIR)
    responses_df = serving.score_requests(
        Inputs(spark, data_dir)[SCORING_REQUESTS], model, as_trained=as_trained
    )
    return serving.write_responses(
        responses_df, VersionedOutput(spark, output_dir) / "answers"
    ).drop("payload")


def record_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = Protocol(),
) -> DataFrame:
    """Train and save the scoring model, then score each request from its payload using the saved artifacts."""
    output = VersionedOutput(spark, output_dir)
    train_scoring_model(
        TrainingSet.build(Inputs(spark, data_dir), output / HISTORY_DIR),
        protocol,
        output,
    )
    return answer_from_saved_model(spark, data_dir, output.path, output.path)


def record_scoring_saved_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = Protocol(),
) -> DataFrame:
    """Like ``record_scoring``, but apply the saved category codes and median, and don't impute missing history."""
    output = VersionedOutput(spark, output_dir)
    train_scoring_model(
        TrainingSet.build(Inputs(spark, data_dir), output / HISTORY_DIR),
        protocol,
        output,
    )
    return answer_from_saved_model(
        spark, data_dir, output.path, output.path, as_trained=True
    )
