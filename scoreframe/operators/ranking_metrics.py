"""Ranking metrics for binary classifiers: ROC and precision-recall curves and the areas under them.

Exact metrics are derived from :func:`compute_threshold_counts`; approximate metrics need a single scan
and shuffle only sketches. Each group is evaluated independently. Rows with a null or NaN score are
excluded, but their group still appears in the summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    percentile_approx,
    spark_partition_id,
    when,
)

from scoreframe.functions.columns import array_literal, number, bucket_index
from scoreframe.operators.running import (
    compute_quantile_boundaries,
    compute_running_totals,
)

# A sketch approximates a class with SKETCH_POINTS quantiles, each with a relative rank error of at
# most 1 / SKETCH_ACCURACY. Up to SKETCH_SHARDS sketches per class are built in parallel.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 10_000
SKETCH_SHARDS = 128

_IS_HIGHEST_SQL = "true_pos + false_pos = positives + negatives"


@dataclass(frozen=True)
class ThresholdCounts:
    """Class counts per group and distinct score, from which all ranking metrics are derived.

    Besides ``by`` and ``threshold``, each row counts the ``positives`` and ``negatives`` with exactly
    that score, at or above it (``true_pos``, ``false_pos``), in the whole group (``..._in_all``)
    and at the next lower score (``..._next``). A group that has null or NaN scores ends with a
    null-threshold row that contributes nothing to the counts.
    """

    rows: DataFrame
    by: Sequence[str]

    def table(self) -> DataFrame:
        """Return ``threshold, positives, negatives, true_pos, false_pos``."""
        scored_df = self.rows.filter("threshold IS NOT NULL")
        return scored_df.select(
            *self.by, "threshold", "positives", "negatives", "true_pos", "false_pos"
        )

    def summary(self, *extra_aggs: Column) -> DataFrame:
        """Return ``positives, negatives, auc, average_precision`` and any ``extra_aggs``.

        ``auc`` is the fraction of correctly ordered positive-negative pairs, with ties counting as
        half, and is null if either class is empty. ``average_precision`` is not interpolated, and
        is null if there are no positives.
        """
        concordant_pairs = "sum(negatives * (true_pos - positives / 2))"
        precision_sum = "sum(positives * try_divide(true_pos, true_pos + false_pos))"
        return self.rows.groupBy(*self.by).agg(
            expr("coalesce(sum(positives), 0) AS positives"),
            expr("coalesce(sum(negatives), 0) AS negatives"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
            expr(f"try_divide({precision_sum}, sum(positives)) AS average_precision"),
            *extra_aggs,
        )

    def roc_points(self) -> DataFrame:
        """Return the ROC curve as ``true_pos, false_pos, threshold, fpr, tpr``.

        The origin's threshold is the maximum score plus one. An intermediate point is dropped if
        its incoming and outgoing steps are equal.
        """
        is_same_step = "positives <=> positives_next AND negatives <=> negatives_next"
        points_df = self.rows.filter(
            f"threshold IS NOT NULL AND ({_IS_HIGHEST_SQL} OR NOT ({is_same_step}))"
        )
        return self._from_origin(points_df, "threshold + 1").selectExpr(
            *self.by,
            "true_pos",
            "false_pos",
            "threshold",
            "try_divide(false_pos, negatives_in_all) AS fpr",
            "try_divide(true_pos, positives_in_all) AS tpr",
        )

    def roc_grid(self, num_intervals: int = 100) -> DataFrame:
        """Return ``point_no, fpr, tpr``: the ROC curve interpolated at evenly spaced false positive rates.

        On a vertical segment, the highest point is used. Groups with an empty class produce
        no rows.
        """
        first_point = (
            f"ceil((false_pos - negatives) * {num_intervals} / negatives_in_all)"
        )
        last_point = f"IF(false_pos = negatives_in_all, {num_intervals}, ceil(false_pos * {num_intervals} / negatives_in_all) - 1)"
        segments_df = self.rows.filter("negatives > 0 AND positives_in_all > 0")
        points_df = segments_df.selectExpr(
            "*",
            f"explode(IF({first_point} <= {last_point}, sequence({first_point}, {last_point}), NULL)) AS point",
        )
        remaining_fraction = (
            f"(false_pos - point * negatives_in_all / {num_intervals}) / negatives"
        )
        return points_df.selectExpr(
            *self.by,
            "int(point) AS point_no",
            f"point / {num_intervals} AS fpr",
            f"IF(point = {num_intervals}, 1, (true_pos - positives * {remaining_fraction}) / positives_in_all) AS tpr",
        )

    def precision_recall_points(self) -> DataFrame:
        """Return ``true_pos, false_pos, threshold, precision, recall`` down to the lowest-scoring positive.

        Every group also gets an endpoint with precision 1, recall 0 and a null threshold.
        """
        points_df = self.rows.filter(
            f"true_pos - positives < positives_in_all OR {_IS_HIGHEST_SQL}"
        )
        return self._from_origin(
            points_df, "NULL", keep_own="positives_in_all > 0"
        ).selectExpr(
            *self.by,
            "true_pos",
            "false_pos",
            "threshold",
            "coalesce(try_divide(true_pos, true_pos + false_pos), 1) AS precision",
            "coalesce(try_divide(true_pos, positives_in_all), 0) AS recall",
        )

    def best_f1(self) -> DataFrame:
        """Return the threshold that maximizes F1 for each group with positives, preferring the highest on ties."""
        candidate = """struct(
            2 * true_pos / (true_pos + false_pos + positives_in_all) AS f1, threshold, true_pos, false_pos,
            true_pos / (true_pos + false_pos) AS precision, true_pos / positives_in_all AS recall)"""
        best_df = (
            self.rows.filter("positives > 0")
            .groupBy(*self.by)
            .agg(expr(f"max({candidate}) AS best"))
        )
        columns = ("threshold", "true_pos", "false_pos", "precision", "recall", "f1")
        return best_df.filter("best IS NOT NULL").select(
            *self.by, *(f"best.{column}" for column in columns)
        )

    def _from_origin(
        self, points_df: DataFrame, origin_threshold: str, keep_own: str = "true"
    ) -> DataFrame:
        """Prepend a point with no predicted positives to each group's curve, without a second pass."""
        current_point = "struct(true_pos, false_pos, threshold)"
        origin_point = f"struct(0L AS true_pos, 0L AS false_pos, double({origin_threshold}) AS threshold)"
        points_array = f"array_compact(array(IF({_IS_HIGHEST_SQL}, {origin_point}, NULL), IF({keep_own}, {current_point}, NULL)))"
        return points_df.selectExpr(
            *self.by, "positives_in_all", "negatives_in_all", f"inline({points_array})"
        )


def compute_threshold_counts(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> ThresholdCounts:
    """Compute exact counts of positives (label 1) and negatives at or above each distinct score.

    Tied scores are aggregated before the shuffle, and running totals are parallelized across score ranges.
    """
    score = number(score_col)
    counts_df = df.groupBy(*group_cols, score.alias("threshold")).agg(
        count(when(col(label_col) == 1, score)).alias("positives"),
        count(when(col(label_col) == 0, score)).alias("negatives"),
    )
    return _build_threshold_counts(
        counts_df, group_cols, compute_quantile_boundaries(df, score)
    )


def approximate_auc(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exact ``positives`` and ``negatives``, and an ``auc`` within 0.0012 of the exact value."""
    count_exprs = (
        f"{name} DIV {SKETCH_POINTS} AS {name}" for name in ("positives", "negatives")
    )
    return (
        _approximate_threshold_counts(df, label_col, score_col, group_cols)
        .summary()
        .selectExpr(*group_cols, *count_exprs, "auc")
    )


def approximate_roc_grid(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str] = (),
    num_intervals: int = 100,
) -> DataFrame:
    """Return :meth:`ThresholdCounts.roc_grid` within 0.0006 of the exact curve in both coordinates."""
    return _approximate_threshold_counts(df, label_col, score_col, group_cols).roc_grid(
        num_intervals
    )


def _approximate_threshold_counts(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str]
) -> ThresholdCounts:
    """Approximate each class with evenly spaced quantiles. All counts are scaled up by ``SKETCH_POINTS``.

    The error in a class's cumulative distribution is at most half the quantile spacing plus the
    sketch's own error. Sketches are sharded so that no single task has to merge all of them.
    """
    probabilities = array_literal(
        [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)], "double"
    )
    sharded_df = df.select(
        *group_cols,
        label_col,
        number(score_col).alias("#score"),
        (spark_partition_id() % SKETCH_SHARDS).alias("#shard"),
    )
    sketches_df = sharded_df.groupBy(*group_cols, label_col, "#shard").agg(
        count("#score").alias("#size"),
        percentile_approx("#score", probabilities, SKETCH_ACCURACY).alias("#points"),
    )
    points_df = sketches_df.withColumn("threshold", explode_outer("#points"))
    counts_df = points_df.groupBy(*group_cols, "threshold").agg(
        F.sum(when(col(label_col) == 1, col("#size")).otherwise(0)).alias("positives"),
        F.sum(when(col(label_col) == 0, col("#size")).otherwise(0)).alias("negatives"),
    )
    return _build_threshold_counts(counts_df, group_cols, edges=[])


def _build_threshold_counts(
    counts_df: DataFrame, group_cols: Sequence[str], edges: Sequence[float]
) -> ThresholdCounts:
    threshold = col("threshold")
    totals_df = compute_running_totals(
        counts_df,
        group_cols,
        -threshold,
        -bucket_index(threshold, edges),
        ["positives", "negatives"],
    )
    renames = {"positives_so_far": "true_pos", "negatives_so_far": "false_pos"}
    return ThresholdCounts(totals_df.withColumnsRenamed(renames), group_cols)
