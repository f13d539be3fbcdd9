"""Tests for column name helpers and for formatting, bucketing and text parsing expressions."""

import csv
import io
import json
from bisect import bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from scoreframe.functions.columns import format_percent, bucket_index
from scoreframe.functions.csv_lines import split_fields
from scoreframe.functions.names import (
    clean_name,
    deduplicate_names,
    find_name_collisions,
    resolve_join_column_names,
)
from scoreframe.functions.numbers import decimal_value, whole_number, whole_value
from scoreframe.functions.payloads import (
    key_count_extractor,
    make_json_object_parser,
    parse_payloads,
    scalar_extractor,
)
from scoreframe.operators.shaping import create_local_df
from tests import brute_force
from tests.support import to_tuples

# Each example runs a Spark job over a batch of values, so a few examples are enough.
batch_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def evaluate_columns(spark, texts, *columns):
    return to_tuples(
        create_local_df(spark, [(text,) for text in texts], "text string").select(
            *columns
        )
    )


def test_clean_name_keeps_ascii_letters_digits_and_underscores():
    assert clean_name("ty__Car loan (new)") == "ty__Carloannew"
    assert clean_name("﻿Crédit ٣") == "Crdit"


def test_duplicate_column_names_are_resolved_per_join():
    assert resolve_join_column_names([["a", "b"], ["a"], ["a", "c"], ["c"]]) == [
        "a_x",
        "b",
        "a_y",
        "a",
        "c_x",
        "c_y",
    ]
    assert resolve_join_column_names([["a"], ["a"]], suffixes=("", "_child")) == [
        "a",
        "a_child",
    ]


@given(st.lists(st.text("aA_12", max_size=3)))
@settings(database=None)
def test_deduplicate_names_renames_only_collisions_and_returns_unique_names(names):
    result = deduplicate_names(names, reserved=["a1"])
    assert not any(find_name_collisions(result, ["a1"]))
    assert [old != new for old, new in zip(names, result)] == find_name_collisions(
        names, ["a1"]
    )


def test_percentages_round_half_to_even(spark):
    fractions_df = create_local_df(
        spark,
        [(1, 8), (1, 800), (3, 800), (1, 4000), (0, 0)],
        "part bigint, whole bigint",
    )
    texts = [
        text
        for (text,) in to_tuples(
            fractions_df.select(format_percent(col("part"), col("whole")))
        )
    ]
    assert texts == ["12.50%", "0.12%", "0.38%", "0.02%", "0.00%"]


@pytest.mark.parametrize(
    "edges",
    [[], [1.0], [float("-inf"), 0.0, 2.0, 5.0], [float(edge) for edge in range(7)]],
)
def test_bucket_index_matches_bisect_right(spark, edges):
    values = [float("-inf"), -1.0, 0.0, 0.5, 1.0, 2.0, 4.9, 5.0, 6.0, float("inf")]
    df = create_local_df(spark, [(value,) for value in values], "value double")
    assert to_tuples(df.select(bucket_index(col("value"), edges))) == [
        (bisect_right(edges, v),) for v in values
    ]


@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[019]{0,20}\.?[005]{0,3}([eE][+-]?[0-9]{0,2})? ?", fullmatch=True
        ),
        min_size=40,
    )
)
@batch_settings
def test_numbers_are_parsed_exactly(spark, texts):
    numbers = map(brute_force.as_decimal, texts)
    expected = [
        (None if number is None else float(number), brute_force.to_int_or_none(number))
        for number in numbers
    ]
    assert (
        evaluate_columns(
            spark, texts, expr(decimal_value("text")), expr(whole_value("text"))
        )
        == expected
    )
    assert list(map(whole_number, texts)) == [integer for _, integer in expected]


@given(
    st.lists(
        st.lists(st.text('a é,"\\', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
@batch_settings
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate_columns(
        spark, buffer.getvalue().splitlines(), split_fields(col("text"))
    ) == [(row,) for row in rows]


json_texts = st.text('aN1-:"\\$é😀\n{}', max_size=6)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_infinity=False)
    | json_texts,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(json_texts, children, max_size=2),
    max_leaves=3,
)


@given(
    st.lists(st.dictionaries(st.sampled_from("abc"), json_values), min_size=20),
    st.booleans(),
)
@batch_settings
def test_extracted_scalars_preserve_json_types(spark, objects, ensure_ascii):
    def to_scalar(value):
        is_number = (
            isinstance(value, (int, float))
            and not isinstance(value, bool)
            and value == value
        )
        return {
            "text": value if isinstance(value, str) else None,
            "number": float(value) if is_number else None,
        }

    scalars = parse_payloads(col("text"), "id", scalar_extractor(["b", "a"]))[
        "extracted"
    ]
    documents = [json.dumps(obj, ensure_ascii=ensure_ascii) for obj in objects]
    assert evaluate_columns(spark, documents, scalars) == [
        ([to_scalar(obj.get(key)) for key in "ba"],) for obj in objects
    ]


def test_pathological_payloads_do_not_fail_the_job(spark):
    # Synthetic parser edge cases: very deep nesting, an unpaired surrogate and oversized numbers.
    payloads = [
        '{"a":' * 100_000,
        '{"id": 1, "a": "\\ud800"}',
        f'{{"id": 1e{"9" * 30}, "a": {"9" * 5000}}}',
    ]
    parsed = evaluate_columns(
        spark, payloads, parse_payloads(col("text"), "id", scalar_extractor(["a"]))
    )
    assert parsed == [
        (None,),
        ({"id": 1, "extracted": [{"text": "\\ud800", "number": None}]},),
        ({"id": None, "extracted": [{"text": None, "number": float("inf")}]},),
    ]


def test_malformed_json_detection_matches_strict_parser(spark):
    # A synthetic document, deliberately corrupted at every position.
    document = '{"a": -1.5e3, "b\\"": ["x,1", NaN, {"c": true}], "d": null}'
    corrupted = [
        document[:position] + inserted + document[position + num_deleted :]
        for position in range(len(document) + 1)
        for inserted in (
            "",
            '"',
            "1",
            "0",
            ",",
            ":",
            "\\",
            "]",
            "}",
            "-",
            ".",
            "e",
            " ",
            "'",
            "NaN",
        )
        for num_deleted in (0, 1, 2, 3)
    ]
    results = evaluate_columns(
        spark,
        corrupted,
        "text",
        parse_payloads(col("text"), "a", key_count_extractor()).isNull(),
    )
    assert results == [
        (text, brute_force.parse_payload(text)[0] == "malformed") for text in corrupted
    ]


@pytest.mark.parametrize(
    ("core", "tail", "valid"),
    [
        ('"]\\"}"', "", True),
        ("1,", "", False),
        ("{]", "", False),
        ('"open', "", False),
        ("1", "}", False),
        ("1", "{}", False),
    ],
)
def test_deeply_nested_payloads_are_validated(core, tail, valid):
    nested = '[{"k": ' * 20_000 + f"[{core}]" + "}]" * 20_000
    members = make_json_object_parser()(f'{{"a b": 7, "deep": {nested}}}{tail}')
    assert members == ({"ab": b"7", "deep": []} if valid else None)
