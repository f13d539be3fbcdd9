"""Tests that folds, holdouts, samples and rebalanced sets are exactly sized, deterministic and unbiased."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc

from scoreframe.learning.validation import Protocol
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import (
    CLASS_INDEX_COL,
    compute_holdout_sizes,
    sample_exact,
    shuffle_classes,
)
from scoreframe.queries import sampling
from scoreframe.runtime import session_settings
from tests import brute_force
from tests.support import assert_same_rows, compute_rank_auc, to_tuples


def make_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).selectExpr(
        "id", f"int(id >= {num_negatives}) AS label"
    )


def shuffled(spark, num_negatives, num_positives, seed=1):
    return shuffle_classes(
        make_labelled_df(spark, num_negatives, num_positives), "id", "label", seed
    )


def read_targets(data_dir):
    return {
        row["sk_id_curr"]: row["target"]
        for row in brute_force.read_rows(data_dir, "application_train")
    }


def max_min_difference(counts):
    return max(counts) - min(counts)


@pytest.mark.parametrize(("zeros", "ones"), [(1000, 80), (13, 9), (7, 0), (2, 4)])
def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(spark, zeros, ones):
    dataset = shuffled(spark, zeros, ones)
    sizes = Counter(to_tuples(dataset.rows.select("label", dataset.fold(5))))
    assert sum(sizes.values()) == zeros + ones
    for labels in ([0], [1], [0, 1]):
        assert (
            max_min_difference(
                [sum(sizes[label, fold] for label in labels) for fold in range(1, 6)]
            )
            <= 1
        )


def test_shuffle_order_depends_on_seed_but_not_partitioning(spark):
    def get_positions(df, seed):
        return sorted(to_tuples(shuffle_classes(df, "id", "label", seed).rows))

    df = make_labelled_df(spark, 2000, 0)
    baseline = get_positions(df, 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert (
            get_positions(df.repartition(3).sortWithinPartitions(desc("id")), 1)
            == baseline
        )
    reseeded = get_positions(df, 2)
    in_first_half = [int(position < 1000) for *_, position in baseline]
    assert compute_rank_auc(in_first_half, range(2000)) == pytest.approx(0.5, abs=0.05)
    assert compute_rank_auc(
        in_first_half, [position for *_, position in reseeded]
    ) == pytest.approx(0.5, abs=0.05)


def test_excluding_fold_reindexes_remaining_rows(spark):
    dataset = shuffled(spark, 23, 8)
    for fold in range(1, 6):
        remaining = dataset.without_fold(fold, 5)
        assert_same_rows(
            remaining.rows.select("id"),
            dataset.rows.where(dataset.fold(5) != fold).select("id"),
        )
        expected = [
            (label, position)
            for label, size in enumerate(remaining.sizes)
            for position in range(size)
        ]
        assert_same_rows(remaining.rows.select("label", CLASS_INDEX_COL), expected)


def test_non_binary_labels_are_rejected(spark):
    with pytest.raises(ValueError, match="2 rows"):
        shuffle_classes(
            spark.range(4).selectExpr("id", "nullif(id, 3) AS label"), "id", "label", 1
        )


@pytest.mark.parametrize(
    ("sizes", "held"),
    [
        ((1000, 80), (331, 26)),
        ((50, 50), (17, 16)),
        ((100, 0), (33, 0)),
        ((1, 2), (0, 1)),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, held):
    assert compute_holdout_sizes(sizes, Fraction(33, 100)) == held


@pytest.mark.parametrize(
    ("sizes", "oversampled", "rebalanced"),
    [
        ((1000, 80), (1000, 200), (285, 200)),
        ((80, 1000), (200, 1000), (200, 285)),
        ((100, 49), (100, 49), (70, 49)),
        ((500, 1), (500, 100), (142, 100)),
        ((10, 10), (10, 10), (10, 10)),
        ((10, 0), (10, 0), (10, 0)),
    ],
)
def test_rebalancing_produces_planned_class_sizes(
    spark, sizes, oversampled, rebalanced
):
    sample = RebalancedSample(shuffled(spark, *sizes), ResamplingRatios(), seed=5)
    assert sample.stage_sizes == {
        "original": sizes,
        "oversampled": oversampled,
        "rebalanced": rebalanced,
    }
    copies = Counter(to_tuples(sample.rows()))
    assert (
        tuple(
            sum(count for (_, row_label), count in copies.items() if row_label == label)
            for label in (0, 1)
        )
        == rebalanced
    )
    assert len(copies) == sample.distinct_rows == min(sizes) + max(rebalanced)
    assert_same_rows(
        sample.weighted(), [(*row, count) for row, count in copies.items()]
    )


def test_strict_resampling_rejects_classes_more_balanced_than_target():
    with pytest.raises(ValueError, match="more even"):
        ResamplingRatios(strict=True).sizes_after(minority=50, majority=100)


def test_folds_undersample_majority_independently(spark):
    dataset = shuffled(spark, 5000, 400)
    first, second = (
        set(
            to_tuples(Protocol().training_draw(dataset, fold).rows().where("label = 0"))
        )
        for fold in (1, 2)
    )
    expected_overlap = 3000 * (len(first) / 4000) ** 2
    assert len(first & second) == pytest.approx(expected_overlap, rel=0.3)


def test_sample_is_exact_deterministic_and_uniform(spark):
    df = spark.range(20_000)
    sampled_ids = {
        row_id for (row_id,) in to_tuples(sample_exact(df, ["id"], 2_500, seed=1))
    }
    assert_same_rows(
        sample_exact(df.repartition(5), ["id"], 2_500, seed=1),
        [(row_id,) for row_id in sampled_ids],
    )
    assert len(sampled_ids) == 2_500
    assert (
        max_min_difference(Counter(row_id // 4_000 for row_id in sampled_ids).values())
        < 120
    )


def test_oversized_sample_returns_all_rows_unless_strict(spark):
    assert sample_exact(spark.range(3), ["id"], 4, seed=1).count() == 3
    with pytest.raises(ValueError, match="4 rows from 3"):
        sample_exact(spark.range(3), ["id"], 4, seed=1, strict=True)


def test_applicant_sample_preserves_row_values(spark, awkward_dir):
    all_applicants = {
        (
            split,
            row["sk_id_curr"],
            row.get("target"),
            row["code_gender"],
            row["days_birth"],
            credit,
        )
        for split in ("train", "test")
        for row in brute_force.read_rows(awkward_dir, f"application_{split}")
        for credit in [
            row["amt_credit"] if row["amt_credit"] == row["amt_credit"] else None
        ]
    }
    assert_same_rows(sampling.applicant_sample(spark, awkward_dir), all_applicants)
    assert (
        len(
            set(to_tuples(sampling.applicant_sample(spark, awkward_dir, size=40)))
            & all_applicants
        )
        == 40
    )


def test_holdout_split_is_independent_of_fold_assignment(spark, lender_dir):
    splits_df = sampling.stratified_holdout(spark, lender_dir)
    joined_rows = to_tuples(
        splits_df.join(
            sampling.stratified_folds(spark, lender_dir), ["sk_id_curr", "target"]
        )
    )
    assert {
        applicant_id: target for applicant_id, target, *_ in joined_rows
    } == read_targets(lender_dir)
    class_sizes = Counter(row[1] for row in joined_rows)
    holdout_sizes = Counter(row[1] for row in joined_rows if row[2] == "test")
    assert (holdout_sizes[0], holdout_sizes[1]) == compute_holdout_sizes(
        (class_sizes[0], class_sizes[1]), Fraction(33, 100)
    )
    assert (
        max_min_difference(
            Counter(fold for *_, split, fold in joined_rows if split == "test").values()
        )
        < 50
    )


def test_resampled_applicant_tables(spark, lender_dir, output):
    targets = read_targets(lender_dir)
    negatives, positives = (list(targets.values()).count(label) for label in (0, 1))

    copies = to_tuples(sampling.oversample_minority(spark, lender_dir, output.path))
    assert {applicant_id: target for applicant_id, target, _ in copies} == targets
    assert [
        sum(count for _, target, count in copies if target == label) for label in (0, 1)
    ] == [negatives, negatives // 5]

    flags_df = sampling.undersample_majority(spark, lender_dir, output.path)
    stored_df = (output / "undersampled").read()
    assert flags_df.count() == len(targets) and "amt_credit" in stored_df.columns
    assert_same_rows(
        flags_df.where("kept").drop("kept"), stored_df.select("sk_id_curr", "target")
    )
    assert_same_rows(
        stored_df.groupBy("target").count(), [(0, positives * 10 // 7), (1, positives)]
    )

    undersampled_size = negatives // 5 * 10 // 7
    assert_same_rows(
        sampling.stage_class_counts(spark, lender_dir, output.path),
        [
            ("original", 0, negatives, negatives),
            ("oversampled", 0, negatives, negatives),
            ("rebalanced", 0, undersampled_size, undersampled_size),
        ]
        + [
            ("original", 1, positives, positives),
            ("oversampled", 1, negatives // 5, positives),
            ("rebalanced", 1, negatives // 5, positives),
        ],
    )


def test_fold_training_sets_exclude_held_out_applicants(spark, data_dir):
    assignments_df = sampling.rebalanced_fold_sets(spark, data_dir)
    held_out_df = assignments_df.where("held_out AND copies = 0").select(
        "sk_id_curr", "target", "fold"
    )
    assert_same_rows(held_out_df, sampling.stratified_folds(spark, data_dir))
    for _, train_pdf in assignments_df.where("NOT held_out").toPandas().groupby("fold"):
        majority, minority = (
            train_pdf.copies[train_pdf.target == label] for label in (0, 1)
        )
        assert minority.min() == 1 and minority.sum() == max(
            len(minority), len(majority) // 5
        )
        assert majority.max() == 1 and majority.sum() == min(
            len(majority), minority.sum() * 10 // 7
        )
