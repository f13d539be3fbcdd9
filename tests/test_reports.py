"""Tests that compare reports on the edge-case tables with row-by-row Python reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from scoreframe.queries import history, matrices, metrics, quality
from scoreframe.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES
from tests import brute_force
from tests.support import assert_same_rows, to_tuples

HISTORY_COUNT_SOURCES = {
    "bureau_rows": ("bureau", "sk_id_bureau"),
    "previous_rows": ("previous_application", "sk_id_prev"),
    "pos_rows": ("pos_cash_balance", "sk_id_prev"),
    "card_rows": ("credit_card_balance", "sk_id_prev"),
    "installment_rows": ("installments_payments", "sk_id_prev"),
}


@pytest.fixture(scope="module")
def tables(awkward_dir):
    """Load the eight input tables as lists of rows, replacing NaN with None."""
    return {
        table.name: [
            {name: value if value == value else None for name, value in row.items()}
            for row in brute_force.read_rows(awkward_dir, table.name)
        ]
        for table in (*APPLICATION_TABLES, *HISTORY_TABLES)
    }


def history_counts(tables, applicant_id):
    non_null_flags = {
        name: [
            row[count_col] is not None
            for row in tables[table]
            if row["sk_id_curr"] == applicant_id
        ]
        for name, (table, count_col) in HISTORY_COUNT_SOURCES.items()
    }
    return {
        name: sum(flags) if flags else None for name, flags in non_null_flags.items()
    }


def compute_pairwise_auc(rows, score_col):
    positives, negatives = (
        [row[score_col] for row in rows if row["target"] == label] for label in (1, 0)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    return (
        len(positives),
        len(negatives),
        sum(pair_scores) / len(pair_scores) if pair_scores else None,
    )


def test_history_counts(spark, awkward_dir, tables):
    expected = []
    for split in ("train", "test"):
        for row in tables[f"application_{split}"]:
            counts = history_counts(tables, row["sk_id_curr"]).values()
            expected.append(
                (
                    split,
                    row["sk_id_curr"],
                    *counts,
                    sum(count is not None for count in counts),
                )
            )
    assert_same_rows(history.applicant_history_counts(spark, awkward_dir), expected)


def test_feature_auc_screen(spark, awkward_dir, tables):
    applications = [
        row | history_counts(tables, row["sk_id_curr"])
        for row in tables["application_train"]
    ]
    numeric_cols = [
        name for name, dtype in APPLICATION_TABLES[0].types.items() if dtype != "string"
    ][2:]
    non_null_rows = {
        name: [row for row in applications if row[name] is not None]
        for name in (*numeric_cols, *HISTORY_COUNT_SOURCES)
    }
    expected = [
        (name, *compute_pairwise_auc(rows, name))
        for name, rows in non_null_rows.items()
    ]
    assert_same_rows(metrics.feature_auc_screen(spark, awkward_dir), expected)


def test_segment_metrics(spark, awkward_dir, tables):
    segments = defaultdict(list)
    for row in tables["application_train"]:
        age = (
            None
            if row["days_birth"] is None
            else str(abs(round(row["days_birth"] / 365)))
        )
        values = {
            "gender": row["code_gender"],
            "family_status": row["name_family_status"],
            "age": age,
        }
        for dimension, value in values.items() if row["ext_risk_2"] is not None else ():
            segments[dimension, "(missing)" if value is None else value].append(row)
    expected = []
    for segment, rows in segments.items():
        num_positives, _, auc = compute_pairwise_auc(rows, "ext_risk_2")
        flagged_labels = [row["target"] for row in rows if row["ext_risk_2"] > 0.5]
        precision_recall = sum(flagged_labels) / max(len(flagged_labels), 1), sum(
            flagged_labels
        ) / max(num_positives, 1)
        expected.append(
            (
                *segment,
                len(rows),
                num_positives,
                len(flagged_labels),
                *precision_recall,
                auc,
            )
        )
    assert_same_rows(metrics.segment_metrics(spark, awkward_dir), expected)


def test_category_code_drift(spark, awkward_dir, tables):
    train, test = (
        sorted(tables[table.name], key=lambda row: row["sk_id_curr"])
        for table in APPLICATION_TABLES
    )
    expected = []
    for name in (
        name for name, dtype in APPLICATION_TABLES[1].types.items() if dtype == "string"
    ):
        train_codes = {
            value: code
            for code, value in enumerate(dict.fromkeys(row[name] for row in train))
        }
        for code, (value, count) in enumerate(
            Counter(row[name] for row in test).items()
        ):
            expected.append(
                (
                    name,
                    code,
                    value,
                    train_codes.get(value, -1),
                    code == train_codes.get(value),
                    count,
                )
            )
    assert_same_rows(matrices.category_code_drift(spark, awkward_dir), expected)


def test_input_audit(spark, awkward_dir, tables):
    applicants = tables["application_train"] + tables["application_test"]
    expected = []
    for name, rows in tables.items():
        key, parents = (
            ("sk_id_bureau", tables["bureau"])
            if name == "bureau_balance"
            else ("sk_id_curr", applicants)
        )
        key_counts, parent_keys = Counter(row[key] for row in rows), {
            parent[key] for parent in parents
        }
        null_keys = key_counts.pop(None, 0)
        duplicates = len(rows) - len({tuple(row.values()) for row in rows})
        orphans = sum(
            count for value, count in key_counts.items() if value not in parent_keys
        )
        expected.append(
            (
                name,
                len(rows),
                len(rows[0]),
                duplicates,
                null_keys,
                len(key_counts),
                max(key_counts.values()),
                orphans,
            )
        )
    assert_same_rows(quality.input_audit(spark, awkward_dir), expected)


def test_approx_payment_medians_are_within_rank_tolerance(spark, awkward_dir, tables):
    medians = to_tuples(quality.approx_payment_medians(spark, awkward_dir))
    assert len(medians) >= 6
    for name, non_null_count, median in medians:
        values = [
            row[name]
            for row in tables["installments_payments"]
            if row[name] is not None
        ]
        assert non_null_count == len(values)
        num_below = sum(value < median for value in values)
        num_above = sum(value > median for value in values)
        assert max(num_below, num_above) <= math.ceil(0.501 * non_null_count)
