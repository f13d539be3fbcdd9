"""Stratified cross-validation with rebalanced training folds, resumable fold by fold."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreframe.learning.boosting import (
    FEATURES_COL,
    BoostedTrees,
    Booster,
    BoostingSettings,
    FitResult,
    prepare_examples,
    split_counts,
)
from scoreframe.operators.label_metrics import predicted_label
from scoreframe.operators.profiling import compute_table_fingerprint
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import ShuffledClasses, shuffle_classes
from scoreframe.operators.shaping import create_local_df, union_tables
from scoreframe.runtime import map_concurrently
from scoreframe.sources.outputs import VersionedOutput, OutputVersion

log = logging.getLogger(__name__)

FOLD_COL = "fold"
TREES_DIR = "trees"
LEAF_ROWS_TABLE = "leaf_rows"


@dataclass(frozen=True)
class Protocol:
    """Training and cross-validation settings.

    ``fold_seed`` controls fold assignment, and ``draw_seed`` controls oversampling and undersampling.
    """

    boosting: BoostingSettings = field(default_factory=BoostingSettings)
    balance: ResamplingRatios = field(default_factory=ResamplingRatios)
    folds: int = 5
    fold_seed: int = 1001
    draw_seed: int = 3

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.folds}."
            )

    @property
    def fold_numbers(self) -> range:
        """The fold numbers, starting at 1."""
        return range(1, self.folds + 1)

    def training_draw(self, shuffled: ShuffledClasses, fold: int) -> RebalancedSample:
        """Rebalance the rows outside ``fold``, using a different sampling seed for each fold."""
        return RebalancedSample(
            shuffled.without_fold(fold, self.folds),
            self.balance,
            self.draw_seed * self.folds + fold,
        )


@dataclass(frozen=True)
class Folds:
    """Examples assigned to folds and written to storage, so every fit reads the same rows."""

    shuffled: ShuffledClasses
    key: str
    identity: str
    """Unique ID of this fold assignment, used to match saved results to it."""

    @classmethod
    def deal(
        cls,
        examples_df: DataFrame,
        key: str,
        label: str,
        config: Protocol,
        output: VersionedOutput,
        source: str | None = None,
    ) -> Folds:
        """Write ``examples_df`` partitioned by fold, unless ``output`` already has the same data and fold settings.

        ``source`` identifies the input data. If omitted, the examples are evaluated to compute a checksum instead.
        """
        examples_df = prepare_examples(examples_df.select(key, label, FEATURES_COL))
        cache_key = [
            config.folds,
            config.fold_seed,
            source or str(compute_table_fingerprint(examples_df)),
        ]
        version = output.latest()
        if not (version and version.facts["dealing"] == cache_key):
            shuffled = shuffle_classes(examples_df, key, label, config.fold_seed)
            if sum(shuffled.sizes) < config.folds:
                raise ValueError(
                    f"Can't deal {sum(shuffled.sizes)} examples into {config.folds} folds."
                )
            version = output.draft()
            # Also partition by label, because resampling reads the two classes separately.
            version.write(
                shuffled.rows.withColumn(FOLD_COL, shuffled.fold(config.folds)),
                partition_by=[FOLD_COL, label],
            )
            version.commit(
                dealing=cache_key, class_sizes=shuffled.sizes, identity=uuid.uuid4().hex
            )
        stored = ShuffledClasses(
            version.read(), label, tuple(version.facts["class_sizes"])
        )
        return cls(stored, key, version.facts["identity"])

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read the examples."""
        return self.shuffled.rows.sparkSession

    def held_out(self, fold: int) -> DataFrame:
        """Return the examples of one fold."""
        return self.shuffled.rows.filter(col(FOLD_COL) == fold)

    def booster(self, fold: int, config: Protocol) -> Booster:
        """Create a booster that trains on the other folds, rebalanced, and uses ``fold`` for early stopping."""
        training_folds = replace(
            self.shuffled, rows=self.shuffled.rows.filter(col(FOLD_COL) != fold)
        )
        return Booster(
            config.training_draw(training_folds, fold),
            self.key,
            self.shuffled.label,
            self.held_out(fold),
        )

    def predictions(self, fits: Mapping[int, FitResult]) -> DataFrame:
        """Return the out-of-fold ``prediction`` and ``predicted_label`` for each fold in ``fits``."""
        scored_df = union_tables(
            fit.trees.score(self.held_out(fold), "prediction")
            for fold, fit in fits.items()
        )
        predicted_label_col = predicted_label(col("prediction")).alias(
            "predicted_label"
        )
        return scored_df.select(
            self.key, self.shuffled.label, FOLD_COL, "prediction", predicted_label_col
        )


def save_fit(
    fit: FitResult,
    feature_names: Sequence[str],
    output: VersionedOutput,
    **metadata: object,
) -> OutputVersion:
    """Overwrite ``output`` with a model, its ordered feature names, its leaf row counts and its losses."""
    version = output.draft()
    fit.trees.save(output.spark, version.path_of(TREES_DIR))
    version.write(fit.leaf_rows, LEAF_ROWS_TABLE)
    return version.commit(
        identity=fit.trees.identity,
        feature_names=list(feature_names),
        train_losses=fit.train_losses,
        valid_losses=fit.valid_losses,
        **metadata,
    )


def load_fit(version: OutputVersion) -> FitResult:
    """Load a fit written by :func:`save_fit`. Raise ``ValueError`` if the model and feature names don't match."""
    trees = BoostedTrees.load(version.folder.spark, version.path_of(TREES_DIR))
    if trees.identity != version.facts["identity"] or trees.feature_count != len(
        version.facts["feature_names"]
    ):
        raise ValueError(
            f"The model and the feature names in {version.folder.path} don't belong together."
        )
    return FitResult(
        trees,
        version.read(LEAF_ROWS_TABLE),
        version.facts["train_losses"],
        version.facts["valid_losses"],
    )


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results: the fitted and saved model for each fold, with reporting methods."""

    folds: Folds
    protocol: Protocol
    fits: Mapping[int, FitResult]
    saved: Mapping[int, OutputVersion]

    @classmethod
    def run(
        cls,
        folds: Folds,
        feature_names: Sequence[str],
        config: Protocol,
        output: VersionedOutput,
        selected_folds: Iterable[int] | None = None,
    ) -> CrossValidation:
        """Fit all folds, or just ``selected_folds``, concurrently and save each to ``output/fold_<n>``.

        A fold that an earlier run completed with the same examples and settings is loaded instead.
        """
        cache_key = {"examples": folds.identity, "protocol": repr(config)}

        def fit_or_load(fold: int) -> tuple[FitResult, OutputVersion]:
            fold_output = output / f"fold_{fold}"
            version = fold_output.latest()
            if (
                version
                and version.facts["recipe"] == cache_key
                and version.facts["feature_names"] == list(feature_names)
            ):
                log.info("Fold %d was finished earlier", fold)
                return load_fit(version), version
            class_sizes = config.training_draw(folds.shuffled, fold).stage_sizes
            log.info("Fold %d trains on classes of %s", fold, class_sizes)
            fit = folds.booster(fold, config).fit(config.boosting)
            return fit, save_fit(
                fit,
                feature_names,
                fold_output,
                recipe=cache_key,
                class_sizes=class_sizes,
            )

        fold_numbers = list(selected_folds or config.fold_numbers)
        fits, versions = zip(*map_concurrently(output.spark, fit_or_load, fold_numbers))
        return cls(
            folds,
            config,
            dict(zip(fold_numbers, fits)),
            dict(zip(fold_numbers, versions)),
        )

    def predictions(self) -> DataFrame:
        """Return the key, label and ``fold, prediction, predicted_label`` columns for the held-out examples."""
        return self.folds.predictions(self.fits)

    def class_counts(self) -> DataFrame:
        """Return the row count per class in each training set, before and after each resampling stage."""
        records = [
            (fold, stage, label, size)
            for fold, version in self.saved.items()
            for stage, sizes in version.facts["class_sizes"].items()
            for label, size in enumerate(sizes)
        ]
        return self._table(
            records,
            f"fold int, stage string, {self.folds.shuffled.label} int, row_count bigint",
        )

    def learning_curve(self) -> DataFrame:
        """Return the training and validation log loss after every boosting round."""
        records = [
            (fold, round_no, *losses)
            for fold, fit in self.fits.items()
            for round_no, losses in enumerate(
                zip(fit.train_losses, fit.valid_losses), start=1
            )
        ]
        return self._table(
            records, "fold int, round_no int, train_loss double, valid_loss double"
        )

    def stopping_points(self) -> DataFrame:
        """Return an early stopping summary per fold: the rounds run, the best round, and the best and last loss."""
        round_limit = self.protocol.boosting.round_limit
        records = []
        for fold, fit in self.fits.items():
            losses = fit.valid_losses
            best_round = fit.trees.rounds
            records.append(
                (
                    fold,
                    round_limit,
                    len(losses),
                    best_round,
                    losses[best_round - 1],
                    losses[-1],
                )
            )
        schema = "fold int, round_limit int, rounds_run int, best_round int, best_loss double, last_loss double"
        return self._table(records, schema)

    def split_counts(self) -> DataFrame:
        """Return ``fold, position, importance`` for the features that the saved models split on."""
        return union_tables(
            split_counts(version.folder.spark, version.path_of(TREES_DIR)).withColumn(
                FOLD_COL, lit(fold)
            )
            for fold, version in self.saved.items()
        )

    def _table(self, records: list[tuple], schema: str) -> DataFrame:
        return create_local_df(self.folds.spark, records, schema)
