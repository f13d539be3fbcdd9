"""Binary classification metrics.

A single aggregation, :func:`compute_confusion_counts`, reduces each group to its confusion matrix,
and every report is a projection of those four counts. Ratios with a zero denominator are 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    stack,
    struct,
    when,
)

from scoreframe.functions.columns import number, format_percent, divide_or_zero

DEFAULT_CUTOFF = 0.5

# Column names and display labels of the four confusion matrix cells.
OUTCOME_LABELS = {
    "true_neg": "True Neg",
    "false_pos": "False Pos",
    "false_neg": "False Neg",
    "true_pos": "True Pos",
}


def predicted_label(score: Column, cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return 1 where the score is strictly above the cutoff, else 0."""
    return (score > cutoff).cast("int")


def compute_confusion_counts(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Count ``true_neg, false_pos, false_neg, true_pos``, skipping scores that are null or NaN."""
    return df.groupBy(*by).agg(*confusion_aggregates(label, score, cutoff))


def confusion_aggregates(
    label: str, score: str, cutoff: float = DEFAULT_CUTOFF
) -> list[Column]:
    """Return aggregate expressions for the four confusion counts, with one observation per row."""
    return weighted_confusion_aggregates(
        (col(label) == 1).cast("int"), (col(label) == 0).cast("int"), score, cutoff
    )


def weighted_confusion_aggregates(
    positives: Column, negatives: Column, score: str, cutoff: float = DEFAULT_CUTOFF
) -> list[Column]:
    """Return aggregate expressions for the four confusion counts, weighting each row by its class counts."""
    is_flagged = number(score) > cutoff
    cases = (
        (~is_flagged, negatives),
        (is_flagged, negatives),
        (~is_flagged, positives),
        (is_flagged, positives),
    )
    return [
        coalesce(F.sum(when(*case)), lit(0)).alias(name)
        for name, case in zip(OUTCOME_LABELS, cases)
    ]


def with_label_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``applicants, flagged, accuracy``, and the ``precision, recall, f1`` of class 1."""
    overall_metrics = {
        "applicants": _total_count(),
        "flagged": expr("true_pos + false_pos"),
        "accuracy": _accuracy(),
    }
    return counts_df.withColumns(
        overall_metrics
        | dict(zip(("precision", "recall", "f1"), _precision_recall_f1(1)))
    )


def confusion_matrix_cells(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``cell, applicants, share, caption`` for all four confusion matrix cells, including empty ones."""
    cells = (
        struct(lit(title).alias("cell"), col(name).alias("applicants"))
        for name, title in OUTCOME_LABELS.items()
    )
    cell_count, total = col("applicants"), col("#total")
    return counts_df.select(
        *by, inline(array(*cells)), _total_count().alias("#total")
    ).select(
        *by,
        "cell",
        cell_count,
        divide_or_zero(cell_count, total).alias("share"),
        concat_ws("\n", "cell", cell_count, format_percent(cell_count, total)).alias(
            "caption"
        ),
    )


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_label, precision, recall, f1score, support`` for both classes and overall.

    The overall rows are ``accuracy``, the macro average and the support-weighted average.
    """
    neg_metrics = _precision_recall_f1(0)
    pos_metrics = _precision_recall_f1(1)
    weighted_metrics = [
        divide_or_zero(neg * _support(0) + pos * _support(1), _total_count())
        for neg, pos in zip(neg_metrics, pos_metrics)
    ]
    report_rows = {
        "0": (*neg_metrics, _support(0)),
        "1": (*pos_metrics, _support(1)),
        "accuracy": (*[_accuracy()] * 3, _total_count()),
        "macro avg": (
            *((neg + pos) / 2 for neg, pos in zip(neg_metrics, pos_metrics)),
            _total_count(),
        ),
        "weighted avg": (*weighted_metrics, _total_count()),
    }
    cells = [
        cell
        for row_label, metrics in report_rows.items()
        for cell in (lit(row_label), *metrics)
    ]
    report = stack(lit(len(report_rows)), *cells).alias(
        "row_label", "precision", "recall", "f1score", "support"
    )
    return counts_df.select(*by, report)


def _tp_fp_fn(label: int) -> tuple[Column, ...]:
    names = (
        ("true_pos", "false_pos", "false_neg")
        if label == 1
        else ("true_neg", "false_neg", "false_pos")
    )
    return tuple(map(col, names))


def _precision_recall_f1(label: int) -> tuple[Column, Column, Column]:
    tp, fp, fn = _tp_fp_fn(label)
    return (
        divide_or_zero(tp, tp + fp),
        divide_or_zero(tp, tp + fn),
        divide_or_zero(2 * tp, 2 * tp + fp + fn),
    )


def _support(label: int) -> Column:
    tp, _, fn = _tp_fp_fn(label)
    return tp + fn


def _total_count() -> Column:
    return expr(" + ".join(OUTCOME_LABELS))


def _accuracy() -> Column:
    return divide_or_zero(expr("true_pos + true_neg"), _total_count())
