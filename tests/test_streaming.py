"""Streaming jobs match the batch results despite a crash between the sink write and the checkpoint commit."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scoreframe.operators.shaping import nan_to_null, create_local_df
from scoreframe.plans.history import summarize_installments
from scoreframe.plans.serving import score_requests
from scoreframe.queries import load_result_sql
from scoreframe.runtime import session_settings
from scoreframe.sources import schemas
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import OutputVersion
from scoreframe.streaming.applicants import CurrentApplicants
from scoreframe.streaming.arrivals import read_inbox_stream
from scoreframe.streaming.payments import PaymentFeatures
from scoreframe.streaming.requests import EnrichedRequests, HourlyTraffic
from scoreframe.streaming.sinks import UpsertTable, append_batch, read_appended_rows
from tests import brute_force
from tests.awkward import write_table
from tests.support import assert_same_rows, get_physical_plan, to_tuples, run_sql


@pytest.fixture
def deliver(spark, data_dir, tmp_path, monkeypatch):
    """Feed a table to a stream in three shuffled micro-batches; the second crashes after its first write."""
    commit = OutputVersion.commit

    def commit_and_crash(version, **metadata):
        commit(version, **metadata)
        raise InterruptedError

    def run(table, start_query, crash=True):
        rows = brute_force.read_rows(data_dir, table.name)
        random.Random(3).shuffle(rows)
        for batch_id in range(3):
            batch_dir = tmp_path / "inbox" / str(batch_id)
            batch_dir.mkdir(parents=True)
            write_table(batch_dir, table, rows[batch_id::3])
            stream_df = read_inbox_stream(
                spark, str(batch_dir.parent), table, files_per_batch=1
            )
            if crash and batch_id == 1:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException
                ):
                    patched.setattr(OutputVersion, "commit", commit_and_crash)
                    start_query(stream_df).awaitTermination()
            else:
                start_query(stream_df).awaitTermination()

    return run


def test_hourly_traffic_in_dst_time_zone(spark, data_dir, output, deliver):
    job = HourlyTraffic(output)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        deliver(schemas.SCORING_REQUESTS, job.start)
    distinct = {
        row["request_id"]: row for row in brute_force.read_requests(data_dir)
    }.values()
    counts = Counter(
        (row["sent_at"].replace(minute=0, second=0, microsecond=0), row["status"])
        for row in distinct
    )
    per_hour = {
        hour: [counts[hour, status] for status in ("ok", "malformed", "no_id")]
        for hour, _ in counts
    }
    assert_same_rows(
        job.read(),
        [(hour, sum(by_status), *by_status) for hour, by_status in per_hour.items()],
    )


def test_duplicate_requests_are_dropped_before_state_store(spark, output, tmp_path):
    duplicates = [
        {"request_id": 1, "sent_at": datetime(2025, 3, 3, 9, 30), "payload": "{}"}
    ] * 30_000
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_table(inbox, schemas.SCORING_REQUESTS, duplicates)
    job = HourlyTraffic(output)
    query = job.start(
        read_inbox_stream(spark, str(inbox), schemas.SCORING_REQUESTS),
        state_partitions=2,
    )
    query.awaitTermination()

    assert to_tuples(job.read()) == [(datetime(2025, 3, 3, 9), 1, 0, 0, 1)]
    (dedupe_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    )
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10
    assert (
        dedupe_state.numShufflePartitions,
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (2, "8")


def test_requests_are_enriched_with_stored_payment_features(
    spark, data_dir, output, deliver
):
    job = EnrichedRequests(output)
    payments_df = Inputs(spark, data_dir)[schemas.INSTALLMENTS_PAYMENTS]
    deliver(
        schemas.SCORING_REQUESTS,
        lambda requests_df: job.start(requests_df, summarize_installments(payments_df)),
    )
    features = {
        row[0]: row[1:]
        for row in to_tuples(run_sql(load_result_sql("installment_features"), data_dir))
    }
    expected = [
        (
            row["request_id"],
            row["customer_id"],
            *features.get(row["customer_id"], [None] * 7),
        )
        for row in brute_force.read_requests(data_dir)
        if row["status"] == "ok"
    ]
    assert_same_rows(job.read(), expected)


def test_payment_features(data_dir, output, deliver):
    job = PaymentFeatures(output)
    deliver(schemas.INSTALLMENTS_PAYMENTS, job.start)
    assert_same_rows(
        job.read(), run_sql(load_result_sql("installment_features"), data_dir)
    )


def test_keeps_latest_form_per_applicant(spark, data_dir, output, deliver):
    job = CurrentApplicants(output)
    existing_df = Inputs(spark, data_dir)[schemas.APPLICATION_TEST]
    deliver(
        schemas.APPLICATION_UPLOADS,
        lambda uploads_df: job.start(uploads_df, existing_df),
    )

    current = {
        form[0]: (*form, None, None) for form in to_tuples(nan_to_null(existing_df))
    }
    rejected = []
    lines = sorted(
        brute_force.iter_upload_lines(data_dir),
        key=lambda line: (line[0]["sent_at"], line[0]["file_id"], line[1]),
    )
    for upload, line_no, text, outcome, form in lines:
        if form:
            current[form[0]] = (*form, upload["file_id"], line_no)
        else:
            rejected.append((upload["file_id"], line_no, text, outcome))
    assert_same_rows(job.read(), current.values())
    assert_same_rows(job.quarantine(), rejected)


def test_upsert_table_compacts_changes_into_snapshots(spark, output):
    table, expected = (
        UpsertTable(output, "key", ["stamp"], max_pending=2, buckets=1),
        {},
    )
    for step, timestamp in enumerate([5, 3, 8, 1, 9, 2, 7]):
        changes = [(0, timestamp), (step % 3 + 1, timestamp)]
        table.upsert(create_local_df(spark, changes, "key int, stamp int").coalesce(1))
        expected |= {key: max(timestamp, expected.get(key, 0)) for key, _ in changes}
        assert_same_rows(table.read(), expected.items())
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compaction_does_not_rewrite_unchanged_buckets(spark, output):
    table = UpsertTable(output, "key", ["stamp"], max_pending=0, buckets=8)
    table.upsert(spark.range(200).selectExpr("id AS key", "1 AS stamp"))
    files_before = set(table.read().inputFiles())
    table.upsert(spark.range(1).selectExpr("id AS key", "2 AS stamp"))
    assert (
        len(
            {
                Path(file).parent
                for file in files_before - set(table.read().inputFiles())
            }
        )
        == 1
    )
    assert_same_rows(table.read(), [(key, 1 + (key == 0)) for key in range(200)])


def test_appended_batches_are_read_with_one_manifest_and_one_scan(
    spark, output, monkeypatch
):
    for batch_id in range(100):
        if batch_id == 50:
            output.draft().write(spark.range(-1, 0, 1, 1))
        append_batch(output, spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    opened_paths = []
    open_version = OutputVersion.open
    monkeypatch.setattr(
        OutputVersion,
        "open",
        lambda path: opened_paths.append(path) or open_version(path),
    )
    result_df = read_appended_rows(output)
    assert len(opened_paths) == get_physical_plan(result_df).count("FileScan") == 1
    assert_same_rows(result_df, spark.range(100))
