"""Tests for ranking and label metrics on hand-checkable scores, and for approximation error bounds."""

import numpy as np
import pytest

from scoreframe.operators.label_metrics import (
    class_report,
    confusion_matrix_cells,
    compute_confusion_counts,
    with_label_metrics,
)
from scoreframe.operators.ranking_metrics import (
    approximate_auc,
    approximate_roc_grid,
    compute_threshold_counts,
)
from scoreframe.operators.shaping import create_local_df
from scoreframe.queries import metrics
from tests.support import assert_same_rows, compute_rank_auc, to_tuples

# Includes a tie across classes, a score exactly at the threshold, and two rows (null, NaN) that the metrics exclude.
SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.5),
    (0, 0.4),
    (0, 0.4),
    (1, 0.2),
    (0, 0.1),
    (1, None),
    (0, float("nan")),
]


def make_scores_df(spark, rows=SCORES):
    return create_local_df(spark, rows, "label int, score double")


def test_ranking_metrics(spark):
    counts = compute_threshold_counts(make_scores_df(spark), "label", "score")
    assert_same_rows(
        counts.table().select("threshold", "true_pos", "false_pos"),
        [(0.9, 1, 0), (0.8, 2, 1), (0.5, 3, 1), (0.4, 3, 3), (0.2, 4, 3), (0.1, 4, 4)],
    )
    assert_same_rows(
        counts.summary(), [(4, 4, 0.71875, (1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)]
    )
    assert_same_rows(counts.best_f1(), [(0.5, 3, 1, 0.75, 0.75, 0.75)])
    expected_tprs = [0.25, 0.375, 0.75, 0.75, 0.75, 0.75, 1, 1, 1]
    assert_same_rows(
        counts.roc_grid(8),
        [(point, point / 8, tpr) for point, tpr in enumerate(expected_tprs)],
    )


def test_roc_curve_drops_intermediate_points_across_score_ranges(spark):
    df = spark.range(1000).selectExpr("int(id >= 600) AS label", "id AS score")
    points_df = (
        compute_threshold_counts(df, "label", "score")
        .roc_points()
        .select("true_pos", "false_pos", "threshold")
    )
    assert_same_rows(
        points_df, [(0, 0, 1000), (1, 0, 999), (400, 0, 600), (400, 600, 0)]
    )


def test_label_metrics(spark):
    counts = compute_confusion_counts(make_scores_df(spark), "label", "score")
    assert_same_rows(
        with_label_metrics(counts), [(3, 1, 2, 2, 8, 3, 0.625, 2 / 3, 1 / 2, 4 / 7)]
    )
    assert ("False Pos", 1, 0.125, "False Pos\n1\n12.50%") in to_tuples(
        confusion_matrix_cells(counts)
    )
    averages = (19 / 30, 5 / 8, 13 / 21, 8)
    assert_same_rows(
        class_report(counts),
        [
            ("0", 3 / 5, 3 / 4, 2 / 3, 4),
            ("1", 2 / 3, 1 / 2, 4 / 7, 4),
            ("accuracy", 0.625, 0.625, 0.625, 8),
        ]
        + [("macro avg", *averages), ("weighted avg", *averages)],
    )


@pytest.mark.parametrize(
    ("rows", "summary", "roc_points", "precision_points"),
    [
        ([(0, 0.3), (1, 0.3), (0, 0.3)], (1, 2, 0.5, 1 / 3), 2, 2),
        ([(0, 0.3), (0, 0.7), (1, None)], (0, 2, None, None), 3, 1),
        ([(1, 0.3), (1, 0.7)], (2, 0, None, 1), 3, 3),
        ([(1, None), (0, None)], (0, 0, None, None), 0, 1),
    ],
)
def test_ties_and_empty_classes(spark, rows, summary, roc_points, precision_points):
    counts = compute_threshold_counts(make_scores_df(spark, rows), "label", "score")
    assert_same_rows(counts.summary(), [summary])
    assert_same_rows(
        approximate_auc(make_scores_df(spark, rows), "label", "score"), [summary[:3]]
    )
    assert (counts.roc_points().count(), counts.precision_recall_points().count()) == (
        roc_points,
        precision_points,
    )
    assert counts.best_f1().count() == min(summary[0], 1)
    assert approximate_roc_grid(
        make_scores_df(spark, rows), "label", "score"
    ).count() == (101 if summary[2] else 0)


@pytest.mark.parametrize(
    "score",
    [
        "noise + label / 3",
        "exp(60 * (noise + label / 9))",
        "round(noise + label / 3)",
        "IF(id % 3 = 0, 0.6, noise)",
    ],
)
def test_approximate_metrics_are_within_error_bounds(spark, score):
    noise_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "*", "int(id % 13 = 0) AS label", "abs(hash(id)) / 2e9 AS noise"
    )
    df = noise_df.selectExpr("label", f"{score} AS score")
    exact_auc = compute_rank_auc(*zip(*to_tuples(df)))
    assert approximate_auc(df, "label", "score").first()["auc"] == pytest.approx(
        exact_auc, abs=0.0012
    )

    exact_roc = np.array(
        sorted(
            to_tuples(
                compute_threshold_counts(df, "label", "score")
                .roc_points()
                .select("fpr", "tpr")
            )
        )
    )
    _, fpr, tpr = np.array(
        sorted(to_tuples(approximate_roc_grid(df, "label", "score")))
    ).T
    tolerance = 0.0007
    assert (np.interp(fpr - tolerance, *exact_roc.T) - tolerance <= tpr).all()
    assert (tpr <= np.interp(fpr + tolerance, *exact_roc.T) + tolerance).all()
    assert len(tpr) == 101 and (np.diff(tpr) >= 0).all() and tpr[-1] == 1


def test_approximate_metrics_for_agency_scores(spark, data_dir):
    exact_rows = sorted(to_tuples(metrics.roc_auc(spark, data_dir)))
    assert sorted(to_tuples(metrics.approx_roc_auc(spark, data_dir))) == [
        pytest.approx(row, abs=0.0012) for row in exact_rows
    ]
    point_counts_df = (
        metrics.approx_roc_curve(spark, data_dir).groupBy("score_name").count()
    )
    assert_same_rows(
        point_counts_df,
        [(name, 101) for name, *_, auc in exact_rows if auc is not None],
    )
