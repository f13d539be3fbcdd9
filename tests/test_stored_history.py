"""Tests for jobs that use stored history: retraining, restarts, monthly rescoring and explanations."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pytest
from scoreframe.plans.history import HistoryFeatures
from scoreframe.plans.rescoring import merge_history, rescore
from scoreframe.plans.training import TrainingSet, train_scoring_model
from scoreframe.queries import load_result_sql
from scoreframe.sources import schemas
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.schemas import APPLICATION_TEST, APPLICATION_TRAIN
from tests.support import FAST_PROTOCOL, assert_same_rows, to_tuples, run_sql

LATEST_ROW_FILTERS = {
    schemas.BUREAU: "days_credit > -99",
    schemas.BUREAU_BALANCE: "months_balance = 0",
    schemas.PREVIOUS_APPLICATION: "days_decision > -99",
    schemas.POS_CASH_BALANCE: "months_balance = -1",
    schemas.CREDIT_CARD_BALANCE: "months_balance = -1",
    schemas.INSTALLMENTS_PAYMENTS: "days_instalment > -30",
}


def test_signature_changes_when_input_file_changes(spark, tmp_path):
    signatures = set()
    for content in ("sk_id_curr\n1\n", "sk_id_curr\n12\n"):
        (tmp_path / "application_train.csv").write_text(content)
        signatures.add(Inputs(spark, str(tmp_path)).signature(APPLICATION_TRAIN))
    assert len(signatures) == 2


def test_incremental_merge_matches_full_recompute_and_updates_scores(
    spark, lender_dir, output, monkeypatch
):
    inputs = Inputs(spark, lender_dir)
    initial_batch = {
        table: inputs[table].filter(f"({predicate}) IS NOT TRUE")
        for table, predicate in LATEST_ROW_FILTERS.items()
    }
    new_batch = {
        table: inputs[table].filter(predicate)
        for table, predicate in LATEST_ROW_FILTERS.items()
    }
    train_scoring_model(
        TrainingSet.on_history(
            inputs, merge_history(initial_batch, "so far", output / "history")
        ),
        FAST_PROTOCOL,
        output,
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(HistoryFeatures, "narrowed_to", raise_interrupted)
        rescore(inputs[APPLICATION_TEST], new_batch, "April", output)
    scores_df, rerun_df = (
        rescore(inputs[APPLICATION_TEST], new_batch, "April", output) for _ in range(2)
    )
    assert (
        scores_df.inputFiles() == rerun_df.inputFiles()
        and len((output / "history").committed()) == 2
    )

    merged_blocks = HistoryFeatures.load(output / "history").blocks
    features = [
        (block, *row)
        for block, summary in merged_blocks.items()
        for row in to_tuples(summary.melted())
    ]
    assert_same_rows(features, run_sql(load_result_sql("history_features"), lender_dir))

    sources = {table.name: table.name for table in LATEST_ROW_FILTERS} | {
        "bureau_balance": "bureau NATURAL JOIN bureau_balance"
    }
    affected_ids_sql = " UNION ".join(
        f"SELECT sk_id_curr FROM {sources[table.name]} WHERE {LATEST_ROW_FILTERS[table]}"
        for table in LATEST_ROW_FILTERS
    )
    expected_sql = f"""
        SELECT sk_id_curr, coalesce(sk_id_curr IN ({affected_ids_sql}), false),
            coalesce(list_sum([bureau_rows, previous_rows, pos_rows, card_rows, installment_rows]), 0)::BIGINT
        FROM ({load_result_sql("applicant_history_counts")}) WHERE split = 'test'"""
    assert_same_rows(
        scores_df.select("sk_id_curr", "refreshed", "rows_after"),
        run_sql(expected_sql, lender_dir),
    )
    changed_df = scores_df.filter(
        "prediction_before != prediction_after OR rows_before != rows_after"
    )
    assert {row.refreshed for row in changed_df.collect()} == {True}
