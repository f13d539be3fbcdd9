"""Tests for parsing and processing JSON scoring requests."""

import json
from collections import Counter
from decimal import Decimal
from scoreframe.operators.shaping import create_local_df
from scoreframe.plans.training import infer_feature_contract
from scoreframe.queries import requests, load_result_sql
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.requests import parse_requests
from tests import brute_force
from tests.support import assert_same_rows, to_tuples, run_sql


def clean_names(spark, data_dir):
    return infer_feature_contract(Inputs(spark, data_dir)).clean_names


def test_parse_requests_returns_expected_validation_results(spark):
    # Synthetic payloads, most of them intentionally invalid.
    expected = [
        ('{"sk_id_curr": 7.0, "a": NaN}', "ok", 7, 2),
        ('{"sk_id_curr": 1, "sk_id_ curr": "7", "a": {"b": 1}}', "ok", 7, 2),
        ('{"sk_id_curr": 9007199254740993.0}', "ok", 2**53 + 1, 1),
        ('{"sk_id_curr": 9223372036854775808}', "no_id", None, 1),
        ('{"SK_ID_CURR": 7, "a": {"sk_id_curr": 7}}', "no_id", None, 2),
        ('{"sk_id_curr": true}', "no_id", None, 1),
        ('{"sk_id_curr": 7} {}', "malformed", None, None),
        ('{"sk_id_curr": 7, "a": Infinity}', "malformed", None, None),
        ('[{"sk_id_curr": 7}]', "malformed", None, None),
        (None, "malformed", None, None),
    ]
    assert (
        to_tuples(
            parse_requests(
                create_local_df(spark, [row[:1] for row in expected], "payload string")
            )
        )
        == expected
    )


def test_validation_and_quarantine(spark, data_dir, output):
    request_rows = brute_force.read_requests(data_dir)
    delivery_counts = Counter(row["request_id"] for row in request_rows)
    rows_by_id = {row["request_id"]: row for row in request_rows}
    key_counts = {
        request_id: len(row["members"])
        for request_id, row in rows_by_id.items()
        if row["members"] is not None
    }
    expected = [
        (
            request_id,
            delivery_counts[request_id],
            row["status"],
            row["customer_id"],
            key_counts.get(request_id),
        )
        for request_id, row in rows_by_id.items()
    ]
    assert_same_rows(
        requests.request_validation(spark, data_dir, output.path), expected
    )

    quarantine_df = (
        (output / "request_verdicts")
        .read()
        .filter("status != 'ok'")
        .select("request_id", "payload")
    )
    assert_same_rows(
        quarantine_df,
        [
            (request_id, row["payload"])
            for request_id, row in rows_by_id.items()
            if row["status"] != "ok"
        ],
    )


def test_request_features(spark, data_dir):
    names = clean_names(spark, data_dir)
    expected = [
        (request_id, position, name, value)
        for request_id, payload in brute_force.read_scorable_requests(data_dir).items()
        for position, (name, value) in enumerate(
            zip(names, brute_force.extract_feature_values(payload, names)), start=1
        )
    ]
    assert_same_rows(requests.request_features(spark, data_dir), expected)


def test_key_coverage(spark, data_dir):
    features = set(clean_names(spark, data_dir))
    payloads = brute_force.read_scorable_requests(data_dir).values()
    expected = []
    for name in features.union(*payloads) - {"sk_id_curr"}:
        values = [payload[name] for payload in payloads if name in payload]
        null_count = values.count(None)
        expected.append(
            (
                name,
                name in features,
                len(values) - null_count,
                null_count,
                len(payloads) - len(values),
            )
        )
    assert_same_rows(requests.request_key_coverage(spark, data_dir), expected)


def test_category_labels_are_encoded_with_saved_codes(spark, data_dir):
    codes = {
        (column, value): code
        for column, code, value, *_ in to_tuples(
            run_sql(load_result_sql("category_codes"), data_dir)
        )
    }

    def encode_value(column, raw_value):
        if isinstance(raw_value, str):
            return (
                (codes[column, raw_value], "label")
                if (column, raw_value) in codes
                else (-1, "unseen")
            )
        return (
            (float(raw_value), "number")
            if isinstance(raw_value, Decimal)
            else (0, "default")
        )

    expected = [
        (request_id, column, *encode_value(column, payload.get(column)))
        for request_id, payload in brute_force.read_scorable_requests(data_dir).items()
        for column in {column for column, _ in codes}
    ]
    assert_same_rows(requests.request_category_codes(spark, data_dir), expected)
