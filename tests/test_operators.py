"""Tests for aggregations, joins, running totals, medians, encoding and profiling on hand-checkable data."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lead, spark_partition_id

from scoreframe.operators.codes import encode, fit_label_encoding
from scoreframe.operators.indicators import Indicator, one_hot_encode, build_vocabulary
from scoreframe.operators.joins import (
    build_key_filter,
    salted_left_join,
    salted_semi_join,
)
from scoreframe.operators.medians import (
    approximate_medians,
    exact_median,
    exact_medians,
    replace_placeholders,
)
from scoreframe.operators.profiling import (
    audit_keys,
    compute_table_fingerprint,
    profile_missing_values,
)
from scoreframe.operators.running import add_row_numbers, compute_running_totals
from scoreframe.operators.shaping import drop_columns, create_local_df
from scoreframe.plans.history import summarize_bureau, summarize_previous
from scoreframe.runtime import session_settings
from tests.support import assert_same_rows, to_tuples

NAN, INFINITY = float("nan"), float("inf")
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_values_df(spark, values, dtype="double"):
    return create_local_df(spark, enumerate(values), f"id bigint, value {dtype}")


def test_two_level_aggregation_computes_mean_of_means(spark):
    balances_df = create_local_df(
        spark,
        [
            (10, 0, "C"),
            (10, -1, "C"),
            (10, -2, "0"),
            (10, None, None),
            (11, 0, "0"),
            (99, 0, "X"),
        ],
        "sk_id_bureau bigint, months_balance bigint, status string",
    )
    bureau_df = create_local_df(
        spark,
        [
            (1, 10, "Active", 100.0),
            (1, 11, "Closed", NAN),
            (1, 12, "Active", 300.0),
            (2, 13, None, 50.0),
        ],
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, amount double",
    )
    summary = summarize_bureau(bureau_df, balances_df)
    status_features = [f"avg_buro_buro_bal_status_{status}" for status in "0CX"]
    bureau_features = ["sk_id_bureau", "amount", "ca__Active", "ca__Closed"]
    assert summary.features == [
        *bureau_features,
        "avg_buro_months_balance",
        *status_features,
        "avg_buro_buro_count",
    ]
    assert_same_rows(
        summary.rows,
        [
            (1, 3, 200, 2 / 3, 1 / 3, -0.5, 0.625, 0.25, 0, 2),
            (2, 1, 50, 0, 0, *[None] * 5),
        ],
    )


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows are duplicates with key 0 and a third have a null key."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_salted_left_join_distributes_hot_and_null_keys_without_losing_rows(
    spark, skewed
):
    lookup_df = spark.range(1500).selectExpr("nullif(id, 2) AS key", "-id AS figure")
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_left_join(skewed, lookup_df, "key", hot_key_rows=50)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 500
        )


def test_salted_left_join_accepts_precomputed_key_counts(spark, skewed):
    lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS figure")
    counts_df = skewed.groupBy("key").count()
    joined_df = salted_left_join(
        skewed,
        lookup_df,
        "key",
        hot_key_rows=50,
        sizes=counts_df.withColumnRenamed("count", "size"),
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_category_proportions_with_high_cardinality(spark):
    rows = [(i, i % 7 or None, f"p{i % 300}" if i % 11 else None) for i in range(1000)]
    df = create_local_df(
        spark,
        [*rows, (0, 9, None)],
        "sk_id_prev bigint, sk_id_curr bigint, purpose string",
    )
    totals = Counter(key for _, key, _ in rows)
    counts = Counter(row[1:] for row in rows)
    purposes = {purpose for *_, purpose in rows} - {None}
    keys = [*range(1, 7), 9]
    expected = [
        (key, f"purpose_{purpose}", counts[key, purpose] / (totals[key] or 1))
        for key in keys
        for purpose in purposes
    ]
    assert_same_rows(
        summarize_previous(df).melted().filter("feature != 'sk_id_prev'"), expected
    )


def test_salted_semi_join_matches_left_semi_join(spark, skewed):
    right_df = skewed.filter("key IS NULL OR key < 100")
    assert_same_rows(
        salted_semi_join(skewed, right_df, "key", hot_key_rows=50),
        skewed.join(right_df, "key", "left_semi"),
    )


def test_key_filter_applies_only_within_key_limit(spark):
    df, keys_df = spark.range(100), spark.range(5)
    assert df.transform(build_key_filter(keys_df, "id", limit=5)).count() == 5
    assert df.transform(build_key_filter(keys_df, "id", limit=4)).count() == 100


def test_running_totals_match_window_functions(spark):
    steps_df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS side", "nullif(id, 299) AS step", "id % 7 AS size"
    )
    totals_df = compute_running_totals(
        steps_df, ["side"], col("step"), expr("coalesce(step DIV 40, 99)"), ["size"]
    )
    ordered_window = Window.partitionBy("side").orderBy(asc_nulls_last("step"))
    group_window = Window.partitionBy("side")
    assert_same_rows(
        totals_df,
        steps_df.select(
            "*",
            F.sum("size").over(ordered_window),
            F.sum("size").over(group_window),
            lead("size").over(ordered_window),
        ),
    )


def test_rows_are_numbered_in_code_point_order(spark):
    words = ["", "B", "a", "é", "￮", "😀", *(f"😀{number:03d}" for number in range(60))]
    expected = [
        (group, number, word)
        for group in "xy"
        for number, word in enumerate([None, *words])
    ]
    df = create_local_df(
        spark,
        [(group, word) for group, _, word in reversed(expected)],
        "side string, word string",
    )
    assert_same_rows(add_row_numbers(df, ["side"], ["word"], "number"), expected)


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([1.0, 2.0, 3.0, 10.0], 2.5),
        ([5.0], 5.0),
        ([1.0, 1.0, 9.0, 9.0, None, NAN], 5.0),
        ([-INFINITY, 2.0, INFINITY, INFINITY], INFINITY),
        ([None, NAN], None),
        ([], None),
    ],
)
def test_exact_median_on_small_inputs(spark, values, median):
    assert exact_median(make_values_df(spark, values), "value") == median


@pytest.mark.parametrize("size", [200_000, 200_001])
def test_medians_on_inputs_exceeding_sketch_capacity(spark, size):
    df = spark.range(0, size, 1, 7).selectExpr(
        "exp(xxhash64(id) / 1e18) AS spread",
        "IF(id % 3 = 0, 7, id) AS heavy",
        "id % 2 * 1e9 AS halves",
    )
    columns = dict(
        zip(df.columns, (list(map(float, column)) for column in zip(*to_tuples(df))))
    )
    expected = [
        (name, size, statistics.median(values)) for name, values in columns.items()
    ]
    assert sorted(to_tuples(exact_medians(df, df.columns))) == sorted(expected)
    for name, non_null_count, estimate in to_tuples(
        approximate_medians(df, df.columns)
    ):
        tail_counts = sum(value < estimate for value in columns[name]), sum(
            value > estimate for value in columns[name]
        )
        assert non_null_count == size and max(tail_counts) <= 0.5002 * size


def test_imputed_median_includes_placeholder_values(spark):
    df = make_values_df(spark, [-400, -300, -200, -100, 0, 365243, None], "bigint")
    imputed_df = df.select(
        replace_placeholders("value", [365243, 0], exact_median(df, "value"))
    )
    assert [value for (value,) in to_tuples(imputed_df)] == [
        -400,
        -300,
        -200,
        -100,
        -150,
        -150,
        None,
    ]


@pytest.mark.parametrize("inline_limit", [2, 256])
def test_label_codes_follow_first_appearance_whether_inlined_or_joined(
    spark, inline_limit
):
    codes = fit_label_encoding(
        make_values_df(spark, ["b", None, "a", "b", "0"], "string").repartition(3),
        ["value"],
        "id",
    )
    test_df = make_values_df(spark, ["0", "a", None, "b", "B", "null", ""], "string")
    assert_same_rows(
        encode(test_df, codes, ["value"], inline_limit),
        enumerate([3, 2, 1, 0, -1, -1, -1]),
    )


def test_null_is_encoded_as_unseen_when_absent_from_training(spark):
    codes = fit_label_encoding(make_values_df(spark, ["a"], "string"), ["value"], "id")
    assert to_tuples(
        encode(make_values_df(spark, [None], "string"), codes, ["value"])
    ) == [(0, -1)]


def test_one_hot_keeps_all_categories_and_encodes_null_as_zeros(spark):
    encoded_df, indicators = one_hot_encode(
        make_values_df(spark, ["a b", None, "AB", "0"], "string"), {"value": "p__"}
    )
    assert indicators == [
        Indicator("p__0", "value", "0"),
        Indicator("p__AB_1", "value", "AB"),
        Indicator("p__ab_2", "value", "a b"),
    ]
    assert to_tuples(encoded_df.drop("id", "value")) == [
        (0, 0, 1),
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, 0),
    ]


def test_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many"):
        build_vocabulary(
            spark.range(20).selectExpr("string(id) AS note"), ["note"], limit=19
        )


def test_column_is_dropped_only_above_missing_rate_threshold(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 4, NULL, '') AS four", "IF(id < 5, double('NaN'), 0) AS five"
    )
    assert_same_rows(
        profile_missing_values(df, df.columns),
        [("four", True, 4, 0.4, False), ("five", False, 5, 0.5, True)],
    )


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="nope"):
        drop_columns(spark.range(1), ["id", "nope"])


def test_audit_of_empty_table_reports_zero_counts(spark):
    assert to_tuples(audit_keys(spark.range(0), "id", spark.range(3))) == [
        (0, 1, 0, 0, 0, 0, 0)
    ]


def test_fingerprint_depends_on_values_but_not_row_order(spark):
    def compute_fingerprint(rows):
        return compute_table_fingerprint(create_local_df(spark, rows, "a int, b int"))

    rows = [(1, None), (2, 3), (2, 3), (4, 5)]
    assert compute_fingerprint(rows) == compute_fingerprint(
        random.Random(1).sample(rows, 4)
    )
    assert compute_fingerprint(rows) != compute_fingerprint([(None, 1), *rows[1:]])
