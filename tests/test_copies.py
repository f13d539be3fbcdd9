"""Tests for counting duplicate rows in tables too large to deduplicate in a single task."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from scoreframe.operators.profiling import deduplicate_with_counts
from tests.support import assert_same_rows, get_physical_plan, to_tuples


def test_partitions_scale_with_table_size_without_map_side_aggregation(spark):
    counts_df = deduplicate_with_counts(
        spark.range(40_000, numPartitions=1).selectExpr("id", "id / 7 AS x"),
        rows_per_task=1_000,
    )
    plan = get_physical_plan(counts_df)
    assert (
        plan.count("Exchange") == 1
        and "Aggregate" not in plan[plan.index("Exchange") :]
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in to_tuples(
            counts_df.select(spark_partition_id(), "copies")
        )
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 1_200


@pytest.mark.parametrize("flood", [0, 5_000])
def test_counts_are_exact_after_repartitioning_and_skewed_rows_are_preaggregated(
    spark, flood
):
    amounts = "array(0D, double('-0.0'), double('NaN'), NULL, 1.5D)"
    df = spark.range(3_000).selectExpr(
        "nullif(id DIV 5, 0) AS loan", f"{amounts}[int(id % 5)] AS amount"
    )
    counts_df = deduplicate_with_counts(
        df.union(spark.range(flood).selectExpr("7L", "1.5D")), rows_per_task=500
    )
    expected = [
        (loan or None, amount, count)
        for loan in range(600)
        for amount, count in ((0.0, 2), (None, 2), (1.5, 1 + flood * (loan == 7)))
    ]
    assert get_physical_plan(counts_df).count("Exchange") == (2 if flood else 1)
    assert_same_rows(counts_df, expected)


def test_collated_strings_and_maps_follow_spark_grouping_semantics(spark):
    text_expr = "IF(id % 2 = 0, 'a', 'A') COLLATE UTF8_LCASE AS text"
    df = spark.range(200).selectExpr(
        "id DIV 2 AS loan", text_expr, "map(1, id DIV 2) AS terms"
    )
    assert (
        to_tuples(deduplicate_with_counts(df, rows_per_task=50).select("copies"))
        == [(2,)] * 100
    )
