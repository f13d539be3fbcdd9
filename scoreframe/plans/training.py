"""Train the risk model on the labelled applicants."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from scoreframe.learning.boosting import Booster, FitResult, prepare_examples
from scoreframe.learning.validation import (
    FOLD_COL,
    CrossValidation,
    Folds,
    Protocol,
    save_fit,
)
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import (
    ShuffledClasses,
    compute_holdout_sizes,
    shuffle_classes,
)
from scoreframe.plans.features import APPLICATION_BLOCK, FeatureContract
from scoreframe.plans.history import HistoryFeatures, history_features
from scoreframe.plans.model import MODEL_DIR, RiskModel, publish_model
from scoreframe.plans.preparation import (
    FormEncoding,
    Preprocessor,
    get_form_fields,
    find_sparse_fields,
)
from scoreframe.runtime import run_concurrently
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICANT_ID, APPLICATION_TRAIN, TARGET

# Fraction of the labelled applicants held out for testing, and the random seed for the split.
HOLDOUT_FRACTION = Fraction(33, 100)
HOLDOUT_SEED = 2


@dataclass(frozen=True)
class TrainingSet:
    """Labelled applicants as ``rows`` of id, target and features, with the fitted preprocessor.

    ``source`` identifies the input files and settings used to build the rows, if their history is stored.
    """

    rows: DataFrame
    preparation: Preprocessor
    history: HistoryFeatures
    source: str | None

    @classmethod
    def build(
        cls,
        inputs: Inputs,
        history_output: VersionedOutput | None = None,
        drop: Sequence[str] | None = None,
    ) -> TrainingSet:
        """Fit the preprocessor and lazily build the rows, excluding sparse fields or those in ``drop``.

        Pass ``history_output`` to persist the history features for scoring or a restart. Otherwise
        they are joined directly from their aggregates, which avoids a shuffle.
        """
        history, encoding = run_concurrently(
            inputs.spark,
            lambda: (
                HistoryFeatures.stored(inputs, history_output)
                if history_output
                else HistoryFeatures.summarize(inputs)
            ),
            lambda: FormEncoding.fit(inputs[APPLICATION_TRAIN], drop),
        )
        return cls.on_history(inputs, history, encoding)

    @classmethod
    def on_history(
        cls,
        inputs: Inputs,
        history: HistoryFeatures,
        encoding: FormEncoding | None = None,
    ) -> TrainingSet:
        """Join the labelled applicants to precomputed history features without reading raw history."""
        encoding = encoding or FormEncoding.fit(inputs[APPLICATION_TRAIN])
        preprocessor = Preprocessor(
            encoding, FeatureContract.of(encoding.fields, history)
        )
        fingerprint = history.identity and repr(
            (history.identity, inputs.signature(APPLICATION_TRAIN), encoding.fields)
        )
        return cls(
            preprocessor.prepare(inputs[APPLICATION_TRAIN], history, [TARGET]),
            preprocessor,
            history,
            fingerprint,
        )

    def stored(self, output: VersionedOutput) -> TrainingSet:
        """Save the feature matrix and preprocessor, and return a copy backed by the saved matrix."""
        return replace(
            self, rows=save_feature_matrix(self.rows, self.preparation, output)
        )

    def deal(self, config: Protocol, output: VersionedOutput) -> Folds:
        """Assign the rows to stratified folds and write them to ``output/folds``."""
        return Folds.deal(
            self.rows, APPLICANT_ID, TARGET, config, output / "folds", self.source
        )


def infer_feature_contract(inputs: Inputs) -> FeatureContract:
    """Infer the feature contract of :meth:`TrainingSet.build` without fitting the median or label encodings."""
    history_feature_names, sparse_fields = run_concurrently(
        inputs.spark,
        lambda: history_features(inputs),
        lambda: find_sparse_fields(inputs[APPLICATION_TRAIN]),
    )
    return FeatureContract(
        {
            APPLICATION_BLOCK: get_form_fields(
                inputs[APPLICATION_TRAIN].drop(*sparse_fields)
            )
        }
        | history_feature_names
    )


def save_feature_matrix(
    prepared: DataFrame, preprocessor: Preprocessor, output: VersionedOutput
) -> DataFrame:
    """Save the prepared rows in wide format along with their preprocessor, and read them back."""
    version = output.draft()
    matrix, _ = run_concurrently(
        output.spark,
        lambda: version.write(preprocessor.contract.to_columns(prepared)),
        lambda: preprocessor.write_to(version),
    )
    version.commit()
    return preprocessor.contract.from_columns(matrix)


def train(
    training_set: TrainingSet,
    config: Protocol,
    output: VersionedOutput,
    only: Iterable[int] | None = None,
) -> CrossValidation:
    """Cross-validate, and publish the last fold's model as the scoring model in ``output/model``.

    A rerun with the same ``output`` reuses the folds and fits only the unfinished ones.
    """
    folds = training_set.deal(config, output)
    validation = CrossValidation.run(
        folds,
        training_set.preparation.contract.columns,
        config,
        output / MODEL_DIR,
        only,
    )
    publish_model(
        training_set.preparation,
        validation.saved[max(validation.saved)],
        output / MODEL_DIR,
    )
    return validation


def train_scoring_model(
    training_set: TrainingSet, config: Protocol, output: VersionedOutput
) -> CrossValidation:
    """Publish the same scoring model as :func:`train`, fitting only the last fold."""
    return train(training_set, config, output, only=[config.folds])


def retrain(
    training_set: TrainingSet, config: Protocol, output: VersionedOutput
) -> DataFrame:
    """Publish the scoring model, save its learning curve, then reload it and score all labelled applicants.

    Each row also includes the number of history ``sources`` containing the applicant, a ``held_out`` flag
    and the early stopping results.
    """
    validation = train_scoring_model(training_set, config, output)
    (output / "learning_curve").write(validation.learning_curve())
    stopping_point = validation.stopping_points().first()
    model = RiskModel.load(output / MODEL_DIR)
    source_count = size(
        array_compact(array(*model.preparation.contract.history_counts()))
    ).alias("sources")
    scored = model.trees.score(training_set.rows, "prediction").select(
        APPLICANT_ID, source_count, "prediction"
    )
    return validation.folds.shuffled.rows.join(scored, APPLICANT_ID).select(
        APPLICANT_ID,
        TARGET,
        "sources",
        (col(FOLD_COL) == config.folds).alias("held_out"),
        "prediction",
        *(
            lit(stopping_point[name]).alias(name)
            for name in ("rounds_run", "best_round", "best_loss")
        ),
    )


def save_out_of_fold_predictions(
    validation: CrossValidation, output: VersionedOutput
) -> DataFrame:
    """Write the out-of-fold predictions and class counts to ``output/held_out``; return the predictions."""
    tables = {
        "predictions": validation.predictions(),
        "class_counts": validation.class_counts(),
    }
    return (output / "held_out").write_all(tables)["predictions"]


@dataclass(frozen=True)
class HoldoutSplit:
    """A single train/test split of the labelled applicants, stratified by target."""

    shuffled: ShuffledClasses
    share: Fraction = HOLDOUT_FRACTION

    @classmethod
    def split(
        cls,
        applicants: DataFrame,
        test_fraction: Fraction = HOLDOUT_FRACTION,
        seed: int = HOLDOUT_SEED,
    ) -> HoldoutSplit:
        """Hold out ``test_fraction`` of the applicants, rounded up, as the test set."""
        return cls(
            shuffle_classes(applicants, APPLICANT_ID, TARGET, seed), test_fraction
        )

    def stored(self, output: VersionedOutput) -> HoldoutSplit:
        """Write the rows as examples, partitioned by class, so that fitting and scoring don't recompute them."""
        examples = output.write(
            prepare_examples(self.shuffled.rows), partition_by=[self.shuffled.label]
        )
        return replace(self, shuffled=replace(self.shuffled, rows=examples))

    @property
    def test_sizes(self) -> tuple[int, int]:
        """Row counts of class 0 and class 1 in the test set."""
        return compute_holdout_sizes(self.shuffled.sizes, self.share)

    def side(self) -> Column:
        """Return a ``side`` column that marks each row as 'train' or 'test'."""
        return (
            when(self.shuffled.in_holdout(self.share), "test")
            .otherwise("train")
            .alias("side")
        )

    def test_rows(self) -> DataFrame:
        """Return the test set."""
        return self.shuffled.rows.filter(self.shuffled.in_holdout(self.share))

    def training_draw(self, ratios: ResamplingRatios, seed: int) -> RebalancedSample:
        """Return a rebalanced sample of the training set."""
        return RebalancedSample(self.shuffled.without_holdout(self.share), ratios, seed)

    def fit(self, config: Protocol) -> FitResult:
        """Fit on the full rebalanced training set without using the test set.

        If the round limit allows for early stopping, a preliminary fit first selects the number
        of boosting rounds using one fold of the training set for validation.
        """
        params = config.boosting
        if params.round_limit > params.patience:
            train_split = self.shuffled.without_holdout(self.share)
            validation_rows = train_split.rows.filter(
                train_split.fold(config.folds) == 1
            )
            tuning_fit = Booster(
                config.training_draw(train_split, 1),
                APPLICANT_ID,
                TARGET,
                validation_rows,
            ).fit(params)
            params = replace(params, round_limit=tuning_fit.trees.rounds)
        return Booster(
            self.training_draw(config.balance, config.draw_seed), APPLICANT_ID, TARGET
        ).fit(params)


def train_with_holdout(
    training_set: TrainingSet, config: Protocol, output: VersionedOutput
) -> HoldoutSplit:
    """Fit a single model with the test set held out, and publish it in ``output/model``."""
    holdout = HoldoutSplit.split(training_set.rows).stored(output / "holdout")
    saved_fit = save_fit(
        holdout.fit(config),
        training_set.preparation.contract.columns,
        output / MODEL_DIR / "holdout",
    )
    publish_model(training_set.preparation, saved_fit, output / MODEL_DIR)
    return holdout
