"""Ingestion, validation and scoring of the application CSV files uploaded by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreframe.learning.validation import Protocol
from scoreframe.plans.history import HISTORY_DIR, HistoryFeatures
from scoreframe.plans.ingest import UploadedFormStore
from scoreframe.plans.model import MODEL_DIR, RiskModel
from scoreframe.plans.scoring import score_uploaded_forms
from scoreframe.plans.training import TrainingSet, train_scoring_model
from scoreframe.runtime import run_concurrently
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICATION_UPLOADS
from scoreframe.sources.uploads import infer_upload_types, build_validation_report


def upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new files into one typed table, quarantining invalid lines with a rejection reason."""
    uploads_df = Inputs(spark, data_dir)[APPLICATION_UPLOADS]
    return (
        UploadedFormStore(VersionedOutput(spark, output_dir) / "uploaded_forms")
        .load(uploads_df)
        .forms()
    )


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's invalid line counts by reason, and how its header differs from the expected schema."""
    return build_validation_report(Inputs(spark, data_dir)[APPLICATION_UPLOADS])


def upload_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to show where schema inference would read numeric columns as strings."""
    return infer_upload_types(Inputs(spark, data_dir)[APPLICATION_UPLOADS])


def score_uploads_from_saved_model(
    spark: SparkSession, data_dir: str, trained_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploads and save a score for each form, using the model and history features in ``trained_dir``."""
    artifacts = VersionedOutput(spark, trained_dir)
    output = VersionedOutput(spark, output_dir)
    forms_df, model = run_concurrently(
        spark,
        lambda: upload_ingest(spark, data_dir, output.path),
        lambda: RiskModel.load(artifacts / MODEL_DIR),
    )
    return _score_and_save_uploads(forms_df, model, artifacts, output)


def upload_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = Protocol(),
) -> DataFrame:
    """Train and save the scoring model, ingest the uploads and score each form using the saved artifacts.

    Ingestion runs concurrently with training to use the cores left idle between short training jobs.
    """
    output = VersionedOutput(spark, output_dir)
    training_set = TrainingSet.build(Inputs(spark, data_dir), output / HISTORY_DIR)
    _, forms_df = run_concurrently(
        spark,
        lambda: train_scoring_model(training_set, protocol, output),
        lambda: upload_ingest(spark, data_dir, output.path),
    )
    return _score_and_save_uploads(
        forms_df, RiskModel.load(output / MODEL_DIR), output, output
    )


def _score_and_save_uploads(
    forms_df: DataFrame,
    model: RiskModel,
    artifacts: VersionedOutput,
    output: VersionedOutput,
) -> DataFrame:
    return (output / "upload_scores").write(
        score_uploaded_forms(
            forms_df, model, HistoryFeatures.load(artifacts / HISTORY_DIR)
        )
    )
