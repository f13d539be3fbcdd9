"""Evaluate how well the three external agency risk scores and individual features predict default.

Each score is evaluated independently on the labelled applicants for whom it is neither null nor NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from scoreframe.functions.columns import number
from scoreframe.operators import ranking_metrics
from scoreframe.operators.label_metrics import (
    class_report,
    confusion_matrix_cells,
    compute_confusion_counts,
    with_label_metrics,
)
from scoreframe.operators.shaping import (
    melt_numeric_columns,
    melt_string_columns,
    get_numeric_columns,
    add_group_placeholders,
)
from scoreframe.plans.dashboard import readable_attributes
from scoreframe.plans.evaluation import all_metrics
from scoreframe.plans.history import HISTORY_COUNTS, with_history_counts
from scoreframe.runtime import checkpoint_df
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.schemas import APPLICANT_ID, APPLICATION_TRAIN, TARGET

AGENCY_SCORES = ("ext_risk_1", "ext_risk_2", "ext_risk_3")
MAIN_AGENCY_SCORE = "ext_risk_2"

_GROUP_COLS = ["score_name"]


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true positives and false positives at every possible threshold."""
    return _compute_threshold_counts(spark, data_dir).table()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact ROC AUC."""
    return (
        _compute_threshold_counts(spark, data_dir).summary().drop("average_precision")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact ROC curve, dropping redundant points."""
    return _compute_threshold_counts(spark, data_dir).roc_points()


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact average precision for the minority (default) class."""
    summary = _compute_threshold_counts(spark, data_dir).summary()
    return summary.selectExpr(
        *_GROUP_COLS,
        "positives + negatives AS applicants",
        "positives",
        "average_precision",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact precision-recall curve."""
    return _compute_threshold_counts(spark, data_dir).precision_recall_points()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F1 for each score, as an alternative to 0.5."""
    return _compute_threshold_counts(spark, data_dir).best_f1()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's ROC AUC in a single scan, for frequent checks on large datasets."""
    return ranking_metrics.approximate_auc(
        _load_agency_scores(spark, data_dir), TARGET, "value", _GROUP_COLS
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each score's ROC curve with 101 points for plotting, in a single scan."""
    return ranking_metrics.approximate_roc_grid(
        _load_agency_scores(spark, data_dir), TARGET, "value", _GROUP_COLS
    )


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, precision, recall and F1, classifying scores above 0.5 as positive."""
    metrics = with_label_metrics(_compute_outcome_counts(spark, data_dir))
    return metrics.select(
        *_GROUP_COLS, "applicants", "flagged", "accuracy", "precision", "recall", "f1"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, proportions and chart labels, classifying scores above 0.5 as positive."""
    return confusion_matrix_cells(_compute_outcome_counts(spark, data_dir), _GROUP_COLS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for both classes, with accuracy and their averages."""
    return class_report(_compute_outcome_counts(spark, data_dir), _GROUP_COLS)


def segment_metrics(
    spark: SparkSession, data_dir: str, score: str = MAIN_AGENCY_SCORE
) -> DataFrame:
    """Compare one score's performance across gender, family status and age segments."""
    scored_applicants = Inputs(spark, data_dir)[APPLICATION_TRAIN].filter(
        number(score).isNotNull()
    )
    attributes = readable_attributes(scored_applicants, None, TARGET, score).withColumn(
        "age", expr("string(bigint(age))")
    )
    melted = melt_string_columns(
        attributes, [TARGET, score], ["gender", "family_status", "age"], "dimension"
    )
    segments = melted.withColumn("segment", coalesce("value", lit("(missing)")))
    group_cols = ["dimension", "segment"]
    metrics = all_metrics(
        ranking_metrics.compute_threshold_counts(segments, TARGET, score, group_cols)
    )
    return metrics.select(
        *group_cols, "applicants", "positives", "flagged", "precision", "recall", "auc"
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric application field and each history count."""
    inputs = Inputs(spark, data_dir)
    applications = inputs[APPLICATION_TRAIN]
    # Threshold counts take two passes, so checkpoint to avoid reading the history tables twice.
    history_counts = checkpoint_df(
        with_history_counts(applications.select(APPLICANT_ID, TARGET), inputs).drop(
            APPLICANT_ID
        )
    )
    field_values = _melt_scores(
        applications,
        get_numeric_columns(applications, without=[APPLICANT_ID, TARGET]),
        "feature",
    )
    feature_values = field_values.unionByName(
        _melt_scores(history_counts, list(HISTORY_COUNTS), "feature")
    )
    return (
        ranking_metrics.compute_threshold_counts(
            feature_values, TARGET, "value", ["feature"]
        )
        .summary()
        .drop("average_precision")
    )


def _melt_scores(applicants: DataFrame, columns: list[str], name_col: str) -> DataFrame:
    return add_group_placeholders(
        melt_numeric_columns(applicants, [TARGET], columns, name_col), name_col, columns
    )


def _load_agency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _melt_scores(
        Inputs(spark, data_dir)[APPLICATION_TRAIN], list(AGENCY_SCORES), "score_name"
    )


def _compute_threshold_counts(
    spark: SparkSession, data_dir: str
) -> ranking_metrics.ThresholdCounts:
    return ranking_metrics.compute_threshold_counts(
        _load_agency_scores(spark, data_dir), TARGET, "value", _GROUP_COLS
    )


def _compute_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_confusion_counts(
        _load_agency_scores(spark, data_dir), TARGET, "value", _GROUP_COLS
    )
