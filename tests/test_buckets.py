"""Tests for shuffle-free joins, aggregations and bucket pruning on bucketed tables."""

import os
import re

from scoreframe.operators.joins import MAX_PUSHDOWN_IDS, build_key_filter
from scoreframe.plans.history import HistoryFeatures
from scoreframe.plans.training import TrainingSet
from scoreframe.runtime import session_settings
from scoreframe.sources.buckets import BucketSpec
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from tests.support import assert_same_rows, get_physical_plan


def write_and_read_bucketed(output, df):
    version = output.draft()
    version.write(df, buckets=BucketSpec("id", 8))
    version.commit()
    return output.read()


def test_bucketed_write_supports_special_path_characters_and_leaves_catalog_unchanged(
    spark, tmp_path
):
    tables_before = spark.catalog.listTables()
    output_dir = tmp_path / "the bank's 100% é"
    bucketed_df = write_and_read_bucketed(
        VersionedOutput(spark, os.path.relpath(output_dir)), spark.range(100)
    )
    assert_same_rows(bucketed_df, [(key,) for key in range(100)])
    assert (
        len(list(output_dir.rglob("*.parquet"))) == 8
        and spark.catalog.listTables() == tables_before
    )


def test_union_of_bucketed_tables_aggregates_by_key_without_shuffle(spark, output):
    first_df, second_df, empty_df = (
        write_and_read_bucketed(output, spark.range(num_rows))
        for num_rows in (50, 30, 0)
    )
    counts_df = first_df.union(second_df).union(empty_df).groupBy("id").count()
    assert_same_rows(counts_df, [(key, 1 + (key < 30)) for key in range(50)])
    assert "Exchange" not in get_physical_plan(counts_df)


def test_key_filter_prunes_buckets_for_small_id_sets(spark, output):
    bucketed_df = write_and_read_bucketed(output, spark.range(-5, 5000))
    filtered_df = bucketed_df.transform(
        build_key_filter(
            spark.createDataFrame([(-3,), (-3,), (None,)], "id long"), "id"
        )
    )
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        filtered_df.distinct()
    )
    assert_same_rows(filtered_df, [(-3,)])
    for num_ids in (0, MAX_PUSHDOWN_IDS, MAX_PUSHDOWN_IDS + 1):
        assert (
            bucketed_df.transform(build_key_filter(spark.range(num_ids), "id")).count()
            == num_ids
        )


def test_join_with_stored_history_shuffles_only_applications(
    spark, awkward_dir, output
):
    inputs = Inputs(spark, awkward_dir)
    HistoryFeatures.stored(inputs, output)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            TrainingSet.on_history(inputs, HistoryFeatures.load(output)).rows
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["sk_id_curr"]
