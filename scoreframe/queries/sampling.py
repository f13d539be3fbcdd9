"""Folds, holdouts, samples and class rebalancing. Results are deterministic per seed for any input partitioning."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from scoreframe.learning.validation import FOLD_COL, Protocol
from scoreframe.operators.rebalancing import ResamplingRatios, RebalancedSample
from scoreframe.operators.sampling import ShuffledClasses, sample_exact, shuffle_classes
from scoreframe.operators.shaping import (
    nan_to_null,
    union_tables,
    add_group_placeholders,
)
from scoreframe.plans.dashboard import APPLICANT_KEYS, EXTRACT_ROWS, EXTRACT_SEED
from scoreframe.plans.training import HOLDOUT_SEED, HoldoutSplit
from scoreframe.runtime import checkpoint_df
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import APPLICANT_ID, APPLICATION_TRAIN, TARGET

_DEFAULT_PROTOCOL = Protocol()


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = _DEFAULT_PROTOCOL.fold_seed
) -> DataFrame:
    """Assign the labelled applicants to five shuffled, equal-sized folds, stratified by target."""
    applicants = _shuffle_applicants(spark, data_dir, seed)
    return applicants.rows.select(
        APPLICANT_ID, TARGET, applicants.fold(_DEFAULT_PROTOCOL.folds).alias(FOLD_COL)
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Hold out 33% of the labelled applicants for testing, stratified by target."""
    holdout = HoldoutSplit(_shuffle_applicants(spark, data_dir, seed))
    return holdout.shuffled.rows.select(APPLICANT_ID, TARGET, holdout.side())


def applicant_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = EXTRACT_ROWS,
    seed: int = EXTRACT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` applicants (default 25,000) from train and test combined, or all if there are fewer."""
    applicants_df = Inputs(spark, data_dir).applicants()
    sample_df = sample_exact(nan_to_null(applicants_df), APPLICANT_KEYS, size, seed)
    return sample_df.select(
        *APPLICANT_KEYS, TARGET, "code_gender", "days_birth", "amt_credit"
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = _DEFAULT_PROTOCOL.draw_seed,
) -> DataFrame:
    """Oversample the minority class to 20% of the majority, save the result and count copies per applicant."""
    sample = RebalancedSample(
        _shuffle_applicants(spark, data_dir, seed),
        ResamplingRatios(undersample_to=None),
        seed,
    )
    oversampled_df = (VersionedOutput(spark, output_dir) / "oversampled").write(
        sample.rows()
    )
    return oversampled_df.groupBy(APPLICANT_ID, TARGET).agg(count("*").alias("copies"))


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = _DEFAULT_PROTOCOL.draw_seed,
) -> DataFrame:
    """Undersample to a minority-to-majority ratio of 0.7, save the result and flag the retained applicants."""
    applicants = _shuffle_applicants(spark, data_dir, seed)
    sample = RebalancedSample(applicants, ResamplingRatios(oversample_to=None), seed)
    (VersionedOutput(spark, output_dir) / "undersampled").write(sample.rows())
    return applicants.rows.select(APPLICANT_ID, TARGET, sample.kept().alias("kept"))


def stage_class_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = _DEFAULT_PROTOCOL.draw_seed,
) -> DataFrame:
    """Save the applicants after both resampling steps and report the actual class counts at each stage."""
    applicants = _shuffle_applicants(spark, data_dir, seed)
    stages = {
        "original": applicants.rows,
        "oversampled": RebalancedSample(
            applicants, ResamplingRatios(undersample_to=None), seed
        ).rows(),
        "rebalanced": (VersionedOutput(spark, output_dir) / "rebalanced").write(
            RebalancedSample(applicants, ResamplingRatios(), seed).rows()
        ),
    }
    all_stages_df = union_tables(
        add_group_placeholders(
            stage_df.select(APPLICANT_ID, TARGET), TARGET, [0, 1]
        ).withColumn("stage", lit(stage))
        for stage, stage_df in stages.items()
    )
    return all_stages_df.groupBy("stage", TARGET).agg(
        count(APPLICANT_ID).alias("row_count"),
        count_distinct(APPLICANT_ID).alias("applicants"),
    )


def rebalanced_fold_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    protocol: Protocol = _DEFAULT_PROTOCOL,
) -> DataFrame:
    """Save each fold's rebalanced training set and count copies per applicant and fold."""
    applicants = _shuffle_applicants(spark, data_dir, protocol.fold_seed)
    applicants = replace(applicants, rows=checkpoint_df(applicants.rows))
    training_df = union_tables(
        protocol.training_draw(applicants, fold).rows().withColumn(FOLD_COL, lit(fold))
        for fold in protocol.fold_numbers
    )
    saved_df = (VersionedOutput(spark, output_dir) / "fold_sets").write(
        training_df, partition_by=[FOLD_COL]
    )

    copy_counts_df = saved_df.groupBy(FOLD_COL, APPLICANT_ID).agg(
        count("*").alias("copies")
    )
    applicant_folds_df = applicants.rows.withColumn(
        FOLD_COL, explode(lit(list(protocol.fold_numbers)))
    ).select(
        FOLD_COL,
        APPLICANT_ID,
        TARGET,
        (col(FOLD_COL) == applicants.fold(protocol.folds)).alias("held_out"),
    )
    return applicant_folds_df.join(
        copy_counts_df, [FOLD_COL, APPLICANT_ID], "left"
    ).fillna(0, ["copies"])


def _shuffle_applicants(
    spark: SparkSession, data_dir: str, seed: int
) -> ShuffledClasses:
    return shuffle_classes(
        Inputs(spark, data_dir)[APPLICATION_TRAIN], APPLICANT_ID, TARGET, seed
    )
