"""Jobs that run individual preprocessing steps or build complete feature matrices.

Matrices are stored with one column per feature and returned with one row per applicant and feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from scoreframe.operators.codes import compare_label_encodings
from scoreframe.plans.dashboard import readable_attributes
from scoreframe.plans.drift import compute_split_drift
from scoreframe.plans.history import HistoryFeatures
from scoreframe.plans.preparation import (
    DAYS_EMPLOYED,
    EMPLOYMENT_SENTINELS,
    Preprocessor,
    employment_median,
    form_codes,
    load_drop_list,
    impute_days_employed,
)
from scoreframe.plans.training import (
    TrainingSet,
    infer_feature_contract,
    save_feature_matrix,
)
from scoreframe.queries.quality import SPARSE_COLUMNS_DIR
from scoreframe.runtime import map_concurrently
from scoreframe.sources.inputs import Inputs, union_splits
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
)


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop: Sequence[str] | None = None,
    drop_list_dir: str | None = None,
) -> DataFrame:
    """Write the training matrix along with its drop list, median, label encodings and feature names.

    By default, fields that are sparse in the current data are dropped. Override this with ``drop`` or
    the list that ``sparse_columns`` wrote to ``drop_list_dir``. Unknown field names raise an error.
    """
    if drop_list_dir:
        drop = [
            *(drop or ()),
            *load_drop_list(VersionedOutput(spark, drop_list_dir) / SPARSE_COLUMNS_DIR),
        ]
    training_set = TrainingSet.build(Inputs(spark, data_dir), drop=drop)
    saved_set = training_set.stored(
        VersionedOutput(spark, output_dir) / "training_matrix"
    )
    return saved_set.preparation.contract.melted(saved_set.rows)


def scoring_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scoring matrix with the saved training features, refitting the median and encodings on the batch."""
    inputs = Inputs(spark, data_dir)
    output = VersionedOutput(spark, output_dir)
    preprocessor, history = _save_and_reload_preprocessor(inputs, output)
    batch_preprocessor = preprocessor.refit(inputs[APPLICATION_TEST])
    prepared = batch_preprocessor.prepare(inputs[APPLICATION_TEST], history)
    return batch_preprocessor.contract.melted(
        save_feature_matrix(prepared, batch_preprocessor, output / "scoring_matrix")
    )


def scoring_matrix_saved_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the new applicants with the features, median and label encodings saved during training."""
    inputs = Inputs(spark, data_dir)
    preprocessor, history = _save_and_reload_preprocessor(
        inputs, VersionedOutput(spark, output_dir)
    )
    return preprocessor.contract.melted(
        preprocessor.prepare(inputs[APPLICATION_TEST], history)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the training applicants and the new applicants."""
    inputs = Inputs(spark, data_dir)
    training_set = TrainingSet.build(inputs)
    return compute_split_drift(
        inputs.applicants(), training_set.preparation, training_set.history
    )


def feature_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ordered, cleaned feature names shared by training and all scoring paths."""
    table = infer_feature_contract(Inputs(spark, data_dir)).table(spark)
    return (VersionedOutput(spark, output_dir) / "feature_contract").write(table)


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label encodings for the training categories, numbered in order of first appearance."""
    codes = form_codes(Inputs(spark, data_dir)[APPLICATION_TRAIN])
    return (
        (VersionedOutput(spark, output_dir) / "category_codes")
        .write(codes)
        .withColumnRenamed("row_count", "applicants")
    )


def category_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories of the new applicants were unseen or encoded differently in training."""
    train_codes, test_codes = map_concurrently(
        spark, form_codes, Inputs(spark, data_dir).open(*APPLICATION_TABLES)
    )
    column_renames = {
        "code": "test_code",
        "saved_code": "train_code",
        "row_count": "applicants",
    }
    return compare_label_encodings(test_codes, train_codes).withColumnsRenamed(
        column_renames
    )


def employment_days_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values in days employed with the exact median of the applicant's split."""
    is_sentinel = coalesce(
        col(DAYS_EMPLOYED).isin(*EMPLOYMENT_SENTINELS), lit(False)
    ).alias("replaced")
    return _apply_with_split_median(
        Inputs(spark, data_dir),
        lambda applications, median: applications.select(
            APPLICANT_ID, impute_days_employed(median).alias(DAYS_EMPLOYED), is_sentinel
        ),
    )


def display_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's gender, family status, days employed, days registered and age for display."""
    return _apply_with_split_median(Inputs(spark, data_dir), readable_attributes)


def _save_and_reload_preprocessor(
    inputs: Inputs, output: VersionedOutput
) -> tuple[Preprocessor, HistoryFeatures]:
    training_set = TrainingSet.build(inputs)
    training_set.preparation.save(output / "preparation")
    return Preprocessor.load(output / "preparation"), training_set.history


def _apply_with_split_median(
    inputs: Inputs, transform: Callable[[DataFrame, float | None], DataFrame]
) -> DataFrame:
    tables = inputs.open(*APPLICATION_TABLES)
    return union_splits(
        *map(
            transform, tables, map_concurrently(inputs.spark, employment_median, tables)
        )
    )
