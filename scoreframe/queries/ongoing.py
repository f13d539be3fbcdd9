"""Incremental jobs: streaming queries over a directory of Parquet files, and monthly batch merges.

A streaming query processes the available files and stops, or keeps polling if ``every`` sets a trigger
interval (such as '1 minute'). Rerunning a job with the same ``output_dir`` resumes its progress. Stateful
queries keep the ``state_partitions`` of their first run, which defaults to the session's shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreframe.plans.deliveries import BalanceFeatureStore, PosFeatureStore
from scoreframe.plans.history import HISTORY_DIR, HistoryFeatures
from scoreframe.plans.model import MODEL_DIR, RiskModel
from scoreframe.plans.rescoring import merge_history, rescore
from scoreframe.sources import schemas
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.streaming.applicants import CurrentApplicants
from scoreframe.streaming.arrivals import read_inbox_stream
from scoreframe.streaming.payments import PaymentFeatures
from scoreframe.streaming.requests import (
    ResponseStream,
    EnrichedRequests,
    HourlyTraffic,
    LatestScores,
)


def answer_arriving_requests(
    spark: SparkSession,
    inbox: str,
    trained_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Respond to each incoming request exactly once, using the model saved in ``trained_dir``."""
    job = ResponseStream(VersionedOutput(spark, output_dir))
    model = RiskModel.load(VersionedOutput(spark, trained_dir) / MODEL_DIR)
    job.start(
        read_inbox_stream(spark, inbox, schemas.SCORING_REQUESTS), model, every
    ).awaitTermination()
    return job.read()


def track_latest_scores(
    spark: SparkSession,
    inbox: str,
    trained_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest score for each customer, using the model saved in ``trained_dir``."""
    job = LatestScores(VersionedOutput(spark, output_dir))
    model = RiskModel.load(VersionedOutput(spark, trained_dir) / MODEL_DIR)
    job.start(
        read_inbox_stream(spark, inbox, schemas.SCORING_REQUESTS), model, every
    ).awaitTermination()
    return job.read()


def track_request_traffic(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain hourly request and failure counts."""
    job = HourlyTraffic(VersionedOutput(spark, output_dir))
    job.start(
        read_inbox_stream(spark, inbox, schemas.SCORING_REQUESTS),
        every,
        state_partitions,
    ).awaitTermination()
    return job.read()


def enrich_arriving_requests(
    spark: SparkSession,
    inbox: str,
    trained_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming requests with the payment features saved in ``trained_dir``."""
    job = EnrichedRequests(VersionedOutput(spark, output_dir))
    history = HistoryFeatures.load(VersionedOutput(spark, trained_dir) / HISTORY_DIR)
    requests_df = read_inbox_stream(spark, inbox, schemas.SCORING_REQUESTS)
    job.start(requests_df, history.blocks["installments"], every).awaitTermination()
    return job.read()


def track_payment_features(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update each applicant's payment features as payments arrive."""
    job = PaymentFeatures(VersionedOutput(spark, output_dir))
    job.start(
        read_inbox_stream(spark, inbox, schemas.INSTALLMENTS_PAYMENTS),
        every,
        state_partitions,
    ).awaitTermination()
    return job.read()


def track_new_applicants(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of new applicants, seeded from ``data_dir`` and updated from branch uploads."""
    job = CurrentApplicants(VersionedOutput(spark, output_dir))
    existing_df = Inputs(spark, data_dir)[schemas.APPLICATION_TEST]
    job.start(
        read_inbox_stream(spark, inbox, schemas.APPLICATION_UPLOADS), existing_df, every
    ).awaitTermination()
    return job.read()


def merge_pos_delivery(
    spark: SparkSession, data_dir: str, delivery: str, output_dir: str
) -> DataFrame:
    """Merge the POS and cash loan balances in ``data_dir`` into the feature store. Idempotent per ``delivery``."""
    store = PosFeatureStore(VersionedOutput(spark, output_dir) / "pos_features")
    store.merge(Inputs(spark, data_dir)[schemas.POS_CASH_BALANCE], delivery)
    return store.features()


def merge_balance_delivery(
    spark: SparkSession, data_dir: str, delivery: str, output_dir: str
) -> DataFrame:
    """Merge the bureau balances in ``data_dir`` into the stored aggregates. Idempotent per ``delivery``."""
    store = BalanceFeatureStore(VersionedOutput(spark, output_dir) / "balance_features")
    store.merge(
        *Inputs(spark, data_dir).open(schemas.BUREAU, schemas.BUREAU_BALANCE), delivery
    )
    return store.applicant_features()


def merge_history_delivery(
    spark: SparkSession, data_dir: str, delivery: str, output_dir: str
) -> DataFrame:
    """Merge the six history tables in ``data_dir`` into the features used for training and scoring."""
    return merge_history(
        Inputs(spark, data_dir),
        delivery,
        VersionedOutput(spark, output_dir) / HISTORY_DIR,
    ).catalogue()


def rescore_after_delivery(
    spark: SparkSession, data_dir: str, delivery: str, trained_dir: str
) -> DataFrame:
    """Merge the history in ``data_dir`` into ``trained_dir`` and rescore the new applicants without retraining."""
    inputs = Inputs(spark, data_dir)
    return rescore(
        inputs[schemas.APPLICATION_TEST],
        inputs,
        delivery,
        VersionedOutput(spark, trained_dir),
    )
