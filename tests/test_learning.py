"""Tests for boosting, early stopping and cross-validation."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql.functions import col, desc, expr, when

from scoreframe.learning import boosting
from scoreframe.learning.boosting import (
    FEATURES_COL,
    BoostedTrees,
    Booster,
    BoostingSettings,
    find_early_stopping_rounds,
)
from scoreframe.learning.validation import (
    TREES_DIR,
    CrossValidation,
    Folds,
    Protocol,
    load_fit,
)
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import shuffle_classes
from scoreframe.plans.training import HoldoutSplit
from scoreframe.sources.outputs import VersionedOutput
from tests.support import assert_same_rows, compute_rank_auc, to_tuples

FEATURE_NAMES = ["signal", "noise", "constant"]
SMALL_PROTOCOL = Protocol(
    BoostingSettings(
        round_limit=3, max_depth=2, min_leaf_rows=10, min_leaf_curvature=0
    ),
    folds=3,
)
EARLY_STOPPING_SETTINGS = replace(
    SMALL_PROTOCOL.boosting, round_limit=200, patience=2, learning_rate=0.2
)


def make_examples(spark, signal_expr="label + hash(id) / 2e9"):
    df = spark.range(900).selectExpr("id", "int(id % 10 = 0) AS label")
    return df.withColumn(
        FEATURES_COL, expr(f"array({signal_expr}, hash(id, 1) / 2e9, 1D)")
    )


def make_rebalanced_sample(df):
    return RebalancedSample(
        shuffle_classes(df, "id", "label", 1), ResamplingRatios(), 1
    )


def cross_validate(df, output, config=SMALL_PROTOCOL, only=None):
    folds = Folds.deal(df, "id", "label", config, output / "folds")
    return CrossValidation.run(folds, FEATURE_NAMES, config, output, only)


def log_loss(model, df):
    scores = to_tuples(model.score(df, "p").select("label", "p"))
    return -sum(math.log(p if label else 1 - p) for label, p in scores) / len(scores)


@pytest.fixture(scope="module")
def validation(spark, tmp_path_factory):
    return cross_validate(
        make_examples(spark),
        VersionedOutput(spark, str(tmp_path_factory.mktemp("validation"))),
    )


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([0.6, 0.5, 0.55, 0.52, 0.4], (2, 4)),
        ([0.6, 0.5, 0.55, 0.4], (4, None)),
        ([0.5, 0.5, 0.5, 0.1], (1, 3)),
    ],
)
def test_early_stopping_with_patience_of_two_rounds(losses, expected):
    assert find_early_stopping_rounds(losses, patience=2) == expected


def test_rejects_round_limit_above_maximum():
    with pytest.raises(ValueError, match="round_limit"):
        BoostingSettings(round_limit=10_001)


@pytest.mark.parametrize("missing", ["NULL", "double('NaN')"])
def test_model_distinguishes_missing_values_from_zero(spark, missing):
    df = make_examples(spark, f"IF(label = 1, {missing}, -(id % 2))")
    scored_df = (
        Booster(make_rebalanced_sample(df), "id", "label")
        .fit(SMALL_PROTOCOL.boosting)
        .trees.score(df, "p")
    )
    assert scored_df.filter("int(p > 0.5) != label").isEmpty()


def test_extreme_values_of_same_sign_get_same_score(spark, validation):
    signals = "1e37, 1e39, double('inf'), -1e37, -1e39, double('-inf')"
    df = spark.sql(f"SELECT explode(array({signals})) AS x").withColumn(
        FEATURES_COL, expr("array(x, 0D, 1D)")
    )
    scores = [row.p for row in validation.fits[1].trees.score(df, "p").collect()]
    assert scores[0] == scores[1] == scores[2] > scores[3] == scores[4] == scores[5]


def test_score_is_constant_with_too_few_rows_to_split(spark):
    small_df = make_examples(spark).filter("id < 200")
    model = (
        Booster(make_rebalanced_sample(small_df), "id", "label")
        .fit(BoostingSettings(round_limit=3))
        .trees
    )
    assert model.score(make_examples(spark), "p").select("p").distinct().count() == 1


def test_boosting_stops_early_and_keeps_best_round(spark, tmp_path, monkeypatch):
    def spy_grow(ensemble, size):
        forest_sizes.append(size)
        original_grow(ensemble, size)

    original_grow = boosting._Ensemble.grow
    forest_sizes = []
    df = make_examples(spark)
    monkeypatch.setattr(boosting._Ensemble, "grow", spy_grow)
    train_sample = make_rebalanced_sample(df.filter("id < 600"))
    validation_df = df.filter("id >= 600")
    settings = replace(EARLY_STOPPING_SETTINGS, min_leaf_rows=23)
    fit = Booster(train_sample, "id", "label", validation_df).fit(settings)

    best_round = fit.trees.rounds
    assert (
        2 * settings.patience
        < len(fit.valid_losses)
        == len(fit.train_losses)
        == best_round + settings.patience
        < 200
    )
    assert fit.valid_losses[best_round - 1] == min(fit.valid_losses)
    fit.trees.save(spark, str(tmp_path / "trees"))
    assert sum(forest_sizes) < len(fit.valid_losses) + settings.forest_rounds
    assert (
        GBTClassificationModel.load(str(tmp_path / "trees")).getMinInstancesPerNode()
        == 23
    )
    assert (
        spark.read.parquet(str(tmp_path / "trees" / "data"))
        .filter("nodeData.rawCount < 23")
        .isEmpty()
    )
    loaded_model = BoostedTrees.load(spark, str(tmp_path / "trees"))
    assert log_loss(loaded_model, validation_df) == pytest.approx(
        fit.valid_losses[best_round - 1]
    )
    assert log_loss(loaded_model, train_sample.rows()) == pytest.approx(
        fit.train_losses[best_round - 1]
    )


def test_holdout_early_stopping_does_not_use_test_split(spark):
    holdout = HoldoutSplit.split(
        make_examples(spark).withColumnsRenamed({"id": "sk_id_curr", "label": "target"})
    )
    masked_features = when(holdout.side() == "train", col(FEATURES_COL)).otherwise(
        expr("array(0D, 0D, 0D)")
    )
    masked_holdout = replace(
        holdout,
        shuffled=replace(
            holdout.shuffled,
            rows=holdout.shuffled.rows.withColumn(FEATURES_COL, masked_features),
        ),
    )
    config = Protocol(EARLY_STOPPING_SETTINGS)
    baseline_model = holdout.fit(config).trees
    masked_model = masked_holdout.fit(config).trees
    assert baseline_model.rounds == masked_model.rounds < 200
    assert log_loss(baseline_model, make_examples(spark)) == log_loss(
        masked_model, make_examples(spark)
    )


def test_out_of_fold_predictions_cover_each_example_once_and_beat_chance(validation):
    ids, labels, _, scores, predicted = zip(*to_tuples(validation.predictions()))
    assert sorted(ids) == list(range(900))
    assert compute_rank_auc(labels, scores) > 0.7
    assert list(predicted) == [int(score > 0.5) for score in scores]


def test_out_of_fold_auc_is_at_chance_without_signal(spark, output):
    overfit_config = replace(
        SMALL_PROTOCOL,
        boosting=BoostingSettings(round_limit=3, min_leaf_rows=1, min_leaf_curvature=0),
    )
    _, labels, _, scores, _ = zip(
        *to_tuples(
            cross_validate(
                make_examples(spark, "hash(id, 2)"), output, overfit_config
            ).predictions()
        )
    )
    assert compute_rank_auc(labels, scores) == pytest.approx(0.5, abs=0.1)


def test_predictions_are_independent_of_partitioning_and_row_order(
    spark, validation, output
):
    repartitioned_run = cross_validate(
        make_examples(spark).repartition(3).sortWithinPartitions(desc("id")), output
    )
    assert sorted(to_tuples(repartitioned_run.predictions())) == sorted(
        to_tuples(validation.predictions())
    )


def test_restart_reuses_completed_folds_unless_data_or_config_changes(
    spark, validation, output
):
    def get_model_id(run):
        return run.fits[2].trees.identity

    partial_run = cross_validate(make_examples(spark), output, only=[2])
    resumed_run = cross_validate(make_examples(spark).repartition(2), output)
    assert get_model_id(resumed_run) == get_model_id(partial_run)
    assert_same_rows(resumed_run.predictions(), validation.predictions())
    assert_same_rows(resumed_run.learning_curve(), validation.learning_curve())

    new_data_run = cross_validate(make_examples(spark, "label"), output, only=[2])
    new_config_run = cross_validate(
        make_examples(spark, "label"),
        output,
        replace(SMALL_PROTOCOL, draw_seed=9),
        only=[2],
    )
    assert (
        len(
            {
                get_model_id(partial_run),
                get_model_id(new_data_run),
                get_model_id(new_config_run),
            }
        )
        == 3
    )


def test_split_count_totals_match_saved_trees(spark, validation):
    counts = to_tuples(
        validation.split_counts().select("fold", "position", "importance")
    )
    assert {position for _, position, _ in counts} <= {1, 2}
    for fold, version in validation.saved.items():
        num_nodes = spark.read.parquet(f"{version.path_of(TREES_DIR)}/data").count()
        num_splits = (num_nodes - validation.fits[fold].trees.rounds) // 2
        assert (
            sum(count for row_fold, _, count in counts if row_fold == fold)
            == num_splits
            > 0
        )


def test_class_counts_are_reported_for_each_resampling_stage(validation):
    stages = {
        "original": (540, 60),
        "oversampled": (540, 108),
        "rebalanced": (154, 108),
    }
    expected = [
        (fold, stage, *label_count)
        for fold in (1, 2, 3)
        for stage in stages
        for label_count in enumerate(stages[stage])
    ]
    assert_same_rows(validation.class_counts(), expected)


def test_load_fit_rejects_metadata_from_another_fit(validation):
    with pytest.raises(ValueError, match="don't belong together"):
        load_fit(replace(validation.saved[1], facts=validation.saved[2].facts))
