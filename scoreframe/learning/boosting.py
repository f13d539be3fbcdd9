"""Gradient-boosted trees for binary classification, with missing value support and early stopping.

MLlib's booster supports neither warm starts nor early-stopping patience, and its forests preprocess the data on
every call. Here the rows are binned once and cached with their current scores. Each forest is a batch of consecutive
boosting rounds: its trees are grown in the same passes, on bootstrap samples, to fit the Newton step of the log loss
at those scores. The cost of a round does not depend on the number of earlier rounds, and the result is saved as a
standard MLlib GBT model.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, xxhash64

from scoreframe.functions.sql_text import quoted
from scoreframe.learning.binning import (
    MISSING_SENTINEL,
    FeatureBins,
    as_blocks,
    bin_features,
    fit_bins,
)
from scoreframe.learning.forests import (
    HistogramChunks,
    advanced,
    grow_forest,
    compute_totals_and_root_histograms,
)
from scoreframe.learning.trees import (
    Trees,
    concat_forests,
    build_leaf_counts_table,
    slice_trees,
    read_trees,
    sum_leaf_values,
    read_tree_nodes,
    write_trees,
)
from scoreframe.operators.rebalancing import COPY_COUNT_COL, RebalancedSample
from scoreframe.runtime import ensure_shared_dir

FEATURES_COL = "#features"
"""Name of the features column: a numeric array with nulls for missing values."""

MODEL_INPUT_COL = "#input"
"""Name of the column with the features converted to model input; see :func:`prepare_examples`."""

MAX_ROUNDS = 10_000

# Each task returns one histogram per node, so it needs enough rows to amortize that overhead,
# but few enough that they all fit in memory.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 150_000

_FORESTS_PER_CHECKPOINT = 16

# PySpark compresses the serialized storage levels, which would force every pass to decompress all rows.
_DESERIALIZED_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_MAX_FEATURE_VALUE = 1e38


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Attributes:
        round_limit: Maximum number of boosting rounds. Each round adds one tree.
        patience: Consecutive rounds without improvement in validation loss before stopping early.
        learning_rate: Shrinkage factor applied to each tree.
        forest_step: Fraction of a Newton step that a forest's trees take together before gradients are
            recomputed. At or below the learning rate, gradients are recomputed after every tree.
        max_depth: Maximum tree depth. Depth 5 allows 32 leaves.
        min_leaf_rows: Minimum number of rows per leaf.
        min_leaf_curvature: Minimum Hessian sum, ``p * (1 - p)``, per leaf, including oversampled copies.
        feature_share: Fraction of features considered at each split.
        row_share: Fraction of rows sampled, with replacement, for each tree.
        max_bins: Maximum number of bins per feature for split finding.
    """

    round_limit: int = MAX_ROUNDS
    patience: int = 100
    learning_rate: float = 0.03
    forest_step: float = 0.75
    max_depth: int = 5
    min_leaf_rows: int = 20
    min_leaf_curvature: float = 39.3259775
    feature_share: float = 0.9497036
    row_share: float = 1.0
    max_bins: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.round_limit <= MAX_ROUNDS:
            raise ValueError(
                f"round_limit must be between 1 and {MAX_ROUNDS}, not {self.round_limit}."
            )
        if self.patience < 1:
            raise ValueError(f"patience must be at least 1, not {self.patience}.")
        for name, minimum in {
            "max_depth": 0,
            "min_leaf_rows": 1,
            "min_leaf_curvature": 0,
            "max_bins": 2,
        }.items():
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}."
                )
        for name in ("feature_share", "row_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)}."
                )

    @property
    def forest_rounds(self) -> int:
        """Number of boosting rounds trained together as one forest."""
        return max(1, round(self.forest_step / self.learning_rate))


def to_model_input(features: str = FEATURES_COL) -> Column:
    """Convert features to the finite float array that the trees expect.

    Null and NaN become a sentinel far below all other values, so one split can separate them from every real
    value, including 0. Very large and infinite values are clipped. Single precision halves the size and masks
    floating-point noise caused by differences in summation order.
    """
    finite_expr = f"IF(x IS NULL OR isnan(x), {MISSING_SENTINEL}F, greatest(-{_MAX_FEATURE_VALUE}F, least(x, {_MAX_FEATURE_VALUE}F)))"
    return expr(
        f"transform(CAST({quoted(features)} AS ARRAY<FLOAT>), x -> {finite_expr})"
    )


def prepare_examples(rows: DataFrame) -> DataFrame:
    """Replace the features column with the model input, for rows that are trained on or scored repeatedly."""
    return (
        rows
        if MODEL_INPUT_COL in rows.columns
        else rows.withColumn(MODEL_INPUT_COL, to_model_input()).drop(FEATURES_COL)
    )


class BoostedTrees:
    """A fitted model that scores batch and streaming DataFrames in Arrow batches, without a shuffle."""

    def __init__(self, trees: Trees, node_stats: np.ndarray, header: Mapping) -> None:
        self._trees = trees
        self._figures = node_stats
        self._header = header
        # Reuse one UDF per input format, so that Spark broadcasts the trees only once for each.
        self._of_input = arrow_udf(self.scorer(from_features=False), "double")
        self._of_features = arrow_udf(self.scorer(), "double")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        return cls(*read_trees(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory in MLlib format."""
        write_trees(spark, path, self._trees, self._figures, self._header)

    @property
    def identity(self) -> str:
        """Unique model ID, preserved across save and load."""
        return self._header["uid"]

    @property
    def feature_count(self) -> int:
        """Number of input features."""
        return self._header["numFeatures"]

    @property
    def rounds(self) -> int:
        """Number of trees in the model."""
        return len(self._trees.roots)

    @property
    def learning_rate(self) -> float:
        """Factor that scales each leaf value before it is added to the log-odds."""
        return self._header["paramMap"]["stepSize"]

    def score(
        self, rows: DataFrame, output_col: str, features: str = FEATURES_COL
    ) -> DataFrame:
        """Add the positive-class probability as ``output_col`` to prepared examples or rows with ``features``.

        The probability is null if the feature array itself is null.
        """
        if MODEL_INPUT_COL in rows.columns:
            return rows.withColumn(output_col, self._of_input(MODEL_INPUT_COL))
        # Spark would interpret to_model_input element by element, whereas the UDF vectorizes it over the batch.
        return rows.withColumn(
            output_col, self._of_features(col(quoted(features)).cast("array<float>"))
        )

    def scorer(self, from_features: bool = True) -> Callable[[pa.Array], pa.Array]:
        """Return the function behind :meth:`score`, for scoring Arrow batches of features or model inputs in a task."""
        trees = self._trees
        num_features = self.feature_count
        learning_rate = self.learning_rate

        def predict_proba(batch: pa.Array) -> pa.Array:
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
            log_odds = np.zeros(len(batch))
            inputs = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(is_valid.sum(), num_features)
            )
            if from_features:
                inputs = np.nan_to_num(
                    np.clip(inputs, -_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE),
                    nan=MISSING_SENTINEL,
                ).astype(np.float32)
            log_odds[is_valid] = learning_rate * sum_leaf_values(trees, inputs)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)), mask=~is_valid)

        return predict_proba


@dataclass(frozen=True)
class FitResult:
    """The model at its best round, its training row count per leaf, and the losses for every round run."""

    trees: BoostedTrees
    leaf_rows: DataFrame
    train_losses: Sequence[float]
    valid_losses: Sequence[float]


def find_early_stopping_rounds(
    losses: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round and the round that triggers early stopping (None if there is none), both 1-based."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, None


class Booster:
    """Trains boosted trees on one rebalanced sample, and can be reused across hyperparameter settings.

    Oversampled rows are weighted rather than duplicated. Rows are partitioned by ``key``, binned and
    checkpointed, so the model is unaffected by the input partitioning or by executor loss.
    Passing ``held_out`` validation rows enables early stopping.
    """

    def __init__(
        self,
        sample: RebalancedSample,
        key: str,
        label: str,
        held_out: DataFrame | None = None,
    ) -> None:
        rows = _prepare_labelled_rows(
            sample.weighted(), key, label, col(COPY_COUNT_COL), held_out=False
        )
        self._spark = rows.sparkSession
        self._stops_early = held_out is not None
        self._binned = {}
        held_out_count = held_out.count() if self._stops_early else 0
        if self._stops_early:
            if not held_out_count:
                raise ValueError("Stopping early needs at least one held-out row.")
            rows = rows.unionByName(
                _prepare_labelled_rows(held_out, key, label, lit(1), held_out=True)
            )
        num_partitions = _choose_task_count(
            self._spark, max(sample.distinct_rows, held_out_count)
        )
        self._rows = rows.repartition(num_partitions, "ticket").sortWithinPartitions(
            "held_out", "ticket"
        )

    def fit(self, settings: BoostingSettings) -> FitResult:
        """Train forests until early stopping triggers or the round limit is reached."""
        ensemble = _Ensemble(*self._binned_rows(settings.max_bins), settings)
        best_round = settings.round_limit
        stop_round = None
        try:
            while not stop_round and ensemble.next_size:
                ensemble.grow(ensemble.next_size)
                if self._stops_early:
                    best_round, stop_round = find_early_stopping_rounds(
                        ensemble.valid_losses, settings.patience
                    )
        finally:
            ensemble.release()
        return FitResult(
            *ensemble.model(self._spark, best_round),
            ensemble.train_losses[:stop_round],
            ensemble.valid_losses[:stop_round],
        )

    def _binned_rows(self, max_bins: int) -> tuple[RDD, FeatureBins]:
        if max_bins not in self._binned:
            ensure_shared_dir(self._spark)
            blocks = as_blocks(self._rows).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                feature_bins = fit_bins(blocks, max_bins)
                self._binned[max_bins] = (
                    _checkpoint_blocks(bin_features(blocks, feature_bins)),
                    feature_bins,
                )
            finally:
                blocks.unpersist()
        return self._binned[max_bins]


class _Ensemble:
    """Training state of one fit: the trees so far, their mean log losses (natural log) and each row's log-odds."""

    def __init__(
        self, blocks: RDD, feature_bins: FeatureBins, settings: BoostingSettings
    ) -> None:
        self.rounds = 0
        self.train_losses = []
        self.valid_losses = []
        self._blocks = blocks
        self._ranges = feature_bins
        self._settings = settings
        self._forests = []
        self._figures = []
        self._leaf_rows = []
        self._root_sums = None
        self._scored = blocks.map(
            lambda block: block | {"log_odds": np.zeros(len(block["label"]))}
        )
        self._scored.persist(_DESERIALIZED_STORAGE_LEVEL)

    @property
    def next_size(self) -> int:
        """Number of trees in the next forest, or 0 once the round limit is reached."""
        return min(
            self._settings.forest_rounds, self._settings.round_limit - self.rounds
        )

    def grow(self, size: int) -> None:
        """Add a forest of ``size`` trees. Hessian-weighted least squares on Newton steps is second-order boosting."""
        root_histograms = self._root_sums if size == self.next_size else None
        forest, node_stats = grow_forest(
            self._scored,
            self._ranges,
            self._settings,
            size,
            self._next_seed(),
            root_histograms,
        )
        self._forests.append(forest)
        self._figures.append(node_stats)
        self.rounds += size
        totals, self._root_sums = self._advance(forest)
        for held_out, sums in totals.items():
            row_count, loss_sums, leaf_counts = np.split(sums, [1, 1 + size])
            (self.valid_losses if held_out else self.train_losses).extend(
                (loss_sums / row_count).tolist()
            )
            if not held_out:
                self._leaf_rows.append(leaf_counts)

    def release(self) -> None:
        """Unpersist the cached rows."""
        self._scored.unpersist()

    def model(self, spark: SparkSession, rounds: int) -> tuple[BoostedTrees, DataFrame]:
        """Return the model truncated to ``rounds`` trees and its training row count per leaf, including copies."""
        trees, nodes = slice_trees(concat_forests(self._forests), 0, rounds)
        trees = trees._replace(
            threshold=self._ranges.upper[
                self._ranges.starts[trees.feature] + trees.threshold
            ]
        )
        param_map = {
            "impurity": "variance",
            "stepSize": float(self._settings.learning_rate),
            "maxDepth": self._settings.max_depth,
            "minInstancesPerNode": self._settings.min_leaf_rows,
        }
        header = {
            "uid": f"gbtc_{uuid.uuid4().hex}",
            "numFeatures": len(self._ranges.common),
            "paramMap": param_map,
        }
        model = BoostedTrees(trees, np.concatenate(self._figures)[nodes], header)
        return model, build_leaf_counts_table(
            spark, trees, np.concatenate(self._leaf_rows)[nodes]
        )

    def _next_seed(self) -> int:
        return self._settings.seed * MAX_ROUNDS + self.rounds

    def _advance(self, forest: Trees) -> tuple[dict[bool, np.ndarray], HistogramChunks]:
        previous = source = self._scored
        if len(self._forests) % _FORESTS_PER_CHECKPOINT == 0:
            log_odds = _checkpoint_blocks(previous.map(lambda block: block["log_odds"]))
            source = self._blocks.zip(log_odds).map(
                lambda pair: pair[0] | {"log_odds": pair[1]}
            )
        self._scored = source.map(
            partial(advanced, forest, self._settings.learning_rate)
        )
        try:
            scored = self._scored.persist(_DESERIALIZED_STORAGE_LEVEL)
            subsampling_rate = self._settings.row_share
            return compute_totals_and_root_histograms(
                scored,
                self._ranges,
                subsampling_rate,
                self.next_size,
                self._next_seed(),
            )
        finally:
            previous.unpersist()


def split_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return a saved model's split count per feature, as ``position`` (1-based) and ``importance``."""
    splits = read_tree_nodes(spark, path).filter(col("left") >= 0)
    return splits.groupBy(expr("feature + 1 AS position")).agg(
        count("*").alias("importance")
    )


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    target_parallelism = min(
        rows // MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return max(1, target_parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def _prepare_labelled_rows(
    rows: DataFrame, key: str, label: str, copies: Column, held_out: bool
) -> DataFrame:
    return prepare_examples(rows).select(
        lit(held_out).alias("held_out"),
        xxhash64(lit("draw"), key).alias("ticket"),
        col(label).cast("int").alias("label"),
        copies.cast("bigint").alias("copies"),
        col(MODEL_INPUT_COL).alias("inputs"),
    )


def _checkpoint_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks.unpersist()
