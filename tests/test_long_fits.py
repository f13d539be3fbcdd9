"""Tests for Spark job counts per forest, split optimality and invariance to partitioning."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import expr

from scoreframe.learning import binning, boosting, forests, trees
from scoreframe.learning.binning import MISSING_SENTINEL, bin_features, fit_bins
from scoreframe.learning.boosting import (
    FEATURES_COL,
    Booster,
    BoostingSettings,
    to_model_input,
)
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import shuffle_classes
from tests.support import to_tuples

SETTINGS = BoostingSettings(
    round_limit=12,
    learning_rate=0.2,
    max_depth=3,
    min_leaf_rows=10,
    min_leaf_curvature=2,
)


def make_examples(spark):
    df = spark.range(1_500).selectExpr("id", "int(id % 10 = 0) AS label")
    features_expr = "array(label + hash(id) / 2e9, IF(id % 4 = 0, NULL, hash(id, 1) / 2e9), double(id % 5 = 0))"
    return df.withColumn(FEATURES_COL, expr(features_expr))


def make_booster(spark):
    df = make_examples(spark)
    train_sample = RebalancedSample(
        shuffle_classes(df.filter("id < 1200"), "id", "label", 1), ResamplingRatios(), 1
    )
    return Booster(train_sample, "id", "label", df.filter("id >= 1200"))


@pytest.fixture(scope="module")
def booster(spark):
    return make_booster(spark)


@pytest.fixture(scope="module")
def fit(booster):
    return booster.fit(SETTINGS)


def test_each_extra_forest_adds_at_most_one_job_per_level_plus_one_for_losses(
    spark, booster, fit
):
    def count_jobs(forest_count):
        sc = spark.sparkContext
        job_group = f"{forest_count} forests"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        booster.fit(
            replace(SETTINGS, round_limit=forest_count * SETTINGS.forest_rounds)
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(4) - count_jobs(1) <= 3 * (SETTINGS.max_depth + 1)


def test_losses_and_next_root_histograms_share_one_job(spark, booster, fit):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "shared passes")
    booster.fit(replace(SETTINGS, round_limit=3 * SETTINGS.forest_rounds))
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert (
        len(sc.statusTracker().getJobIdsForGroup("shared passes"))
        == 3 * SETTINGS.max_depth + 1
    )


def test_precomputed_root_histograms_give_same_fit_with_partial_last_forest(
    booster, monkeypatch
):
    settings = replace(
        SETTINGS, round_limit=2 * SETTINGS.forest_rounds + 1, row_share=0.7
    )
    precomputed_fit = booster.fit(settings)
    monkeypatch.setattr(
        boosting, "grow_forest", lambda *args: forests.grow_forest(*args[:-1])
    )
    recomputed_fit = booster.fit(settings)
    assert (precomputed_fit.train_losses, precomputed_fit.valid_losses) == (
        recomputed_fit.train_losses,
        recomputed_fit.valid_losses,
    )
    assert len(precomputed_fit.valid_losses) == settings.round_limit


def test_blocks_are_cached_deserialized_with_disk_fallback(booster, monkeypatch):
    def spy_grow_forest(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return forests.grow_forest(blocks, *args)

    storage_levels = []
    monkeypatch.setattr(boosting, "grow_forest", spy_grow_forest)
    booster.fit(replace(SETTINGS, round_limit=2 * SETTINGS.forest_rounds))
    assert len(storage_levels) == 2 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_fit_is_unchanged_by_multiple_blocks_per_task_and_columnwise_comparison(
    spark, fit, monkeypatch
):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(trees, "_MIN_COMPARED_ROWS", 1)
    columnwise_fit = make_booster(spark).fit(SETTINGS)
    assert columnwise_fit.train_losses == pytest.approx(fit.train_losses, rel=1e-12)
    assert columnwise_fit.valid_losses == pytest.approx(fit.valid_losses, rel=1e-12)
    assert sorted(to_tuples(columnwise_fit.leaf_rows)) == sorted(
        to_tuples(fit.leaf_rows)
    )


def test_saved_model_gives_same_scores_in_mllib(spark, fit, tmp_path):
    fit.trees.save(spark, str(tmp_path / "trees"))
    scored_df = fit.trees.score(make_examples(spark), "p").withColumn(
        "features", array_to_vector(to_model_input())
    )
    comparison_df = GBTClassificationModel.load(str(tmp_path / "trees")).transform(
        scored_df
    )
    scores, mllib_scores = zip(
        *to_tuples(comparison_df.select("p", vector_to_array("probability")[1]))
    )
    assert scores == pytest.approx(mllib_scores, abs=1e-12) and len(set(scores)) > 20


def test_arrow_batch_scoring_matches_dataframe_scoring(spark, fit):
    edge_values = [None, math.nan, 0.0, 0.3, 1e39, -1e39, math.inf, -math.inf]
    features = [
        None,
        *([first, second, 1.0] for first in edge_values for second in edge_values),
    ]
    df = spark.createDataFrame(
        [(row,) for row in features], f"`{FEATURES_COL}` array<double>"
    )
    scores = fit.trees.scorer()(pa.array(features)).to_pylist()
    assert (
        scores == [row.p for row in fit.trees.score(df, "p").collect()]
        and scores[0] is None
    )


def test_fit_is_unchanged_by_more_tasks_and_checkpoints(spark, fit, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 70)
    monkeypatch.setattr(boosting, "_FORESTS_PER_CHECKPOINT", 2)
    repartitioned_fit = make_booster(spark).fit(SETTINGS)
    assert repartitioned_fit.train_losses == pytest.approx(fit.train_losses)
    assert repartitioned_fit.valid_losses == pytest.approx(fit.valid_losses)
    assert sorted(to_tuples(repartitioned_fit.leaf_rows)) == sorted(
        to_tuples(fit.leaf_rows)
    )


def test_splits_are_optimal_under_constraints_and_leaf_values_are_newton_steps(
    spark, monkeypatch
):
    rng, num_rows = np.random.default_rng(0), 3_000
    inputs = rng.normal(size=(num_rows, 3)).astype(np.float32)
    inputs[rng.random(num_rows) < 0.01, 1], inputs[rng.random(num_rows) < 0.7, 2] = (
        MISSING_SENTINEL,
        0,
    )
    label = (
        rng.normal(size=num_rows) < inputs[:, 0] + inputs[:, 2] + (inputs[:, 1] < 0)
    ).astype(np.int8)
    weights = rng.integers(1, 4, num_rows)
    columns = {
        "inputs": inputs,
        "label": label,
        "copies": weights,
        "ticket": np.arange(num_rows, dtype=np.uint64),
    }
    halves = [
        {name: values[half::2] for name, values in columns.items()}
        | {"held_out": False}
        for half in (0, 1)
    ]
    blocks = spark.sparkContext.parallelize(halves, 2)
    bins = fit_bins(blocks, 16)
    upper_bounds = np.split(bins.upper, bins.starts[1:-1])
    assert [len(bounds) for bounds in upper_bounds] == [16] * 3 and upper_bounds[1][
        0
    ] < -1e38 < -10 < upper_bounds[1][1]

    monkeypatch.setattr(forests, "_draw_counts", lambda mean: np.ones(2**16, np.uint8))
    scored_blocks = bin_features(blocks, bins).map(
        lambda block: block | {"log_odds": np.zeros(len(block["label"]))}
    )
    settings = replace(
        SETTINGS,
        max_depth=5,
        feature_share=1.0,
        min_leaf_rows=40,
        min_leaf_curvature=20,
    )
    tree, _ = forests.grow_forest(scored_blocks, bins, settings, 1, 0)
    gradient = weights * (label - 0.5)
    hessian = weights / 4

    def score_split(*masks):
        is_valid = all(mask.sum() >= 40 and hessian[mask].sum() >= 20 for mask in masks)
        return (
            sum(gradient[mask].sum() ** 2 / hessian[mask].sum() for mask in masks)
            if is_valid
            else 0
        )

    def split_mask(mask, feature, bound):
        return mask & (inputs[:, feature] <= bound), mask & (inputs[:, feature] > bound)

    def check_subtree(node, mask, depth):
        assert tree.value[node] == pytest.approx(
            gradient[mask].sum() / hessian[mask].sum()
        )
        best_score = max(
            score_split(*split_mask(mask, feature, bound))
            for feature in range(3)
            for bound in upper_bounds[feature]
        )
        if tree.is_leaf[node]:
            assert depth == 5 or best_score <= score_split(mask) + 1e-6
            return
        child_masks = split_mask(
            mask,
            tree.feature[node],
            upper_bounds[tree.feature[node]][tree.threshold[node]],
        )
        assert score_split(*child_masks) == pytest.approx(best_score)
        for child, child_mask in zip(tree.children[node], child_masks):
            check_subtree(child, child_mask, depth + 1)

    check_subtree(0, np.ones(num_rows, bool), 0)
    assert tree.is_leaf.sum() > 16
