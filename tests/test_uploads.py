"""Tests for ingesting CSV files uploaded by branches."""

import re
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from scoreframe.plans.ingest import UploadedFormStore
from scoreframe.queries import uploads
from scoreframe.runtime import session_settings
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.schemas import APPLICATION_UPLOADS
from scoreframe.sources.uploads import LINES_PER_BLOCK, parse_lines
from tests import brute_force
from tests.support import assert_same_rows


def get_expected_accepted_forms(data_dir):
    lines = brute_force.iter_upload_lines(data_dir)
    return [
        (upload["file_id"], line_no, *form)
        for upload, line_no, _, _, form in lines
        if form
    ]


def test_valid_lines_are_typed_and_invalid_lines_quarantined(spark, data_dir, output):
    assert_same_rows(
        uploads.upload_ingest(spark, data_dir, output.path),
        get_expected_accepted_forms(data_dir),
    )
    rejected = [
        (upload["file_id"], line_no, text, outcome)
        for upload, line_no, text, outcome, form in brute_force.iter_upload_lines(
            data_dir
        )
        if not form
    ]
    assert_same_rows(
        UploadedFormStore(output / "uploaded_forms").quarantine(), rejected
    )


def test_reloading_files_is_idempotent(spark, awkward_dir, output):
    uploads_df = Inputs(spark, awkward_dir)[APPLICATION_UPLOADS]
    store = UploadedFormStore(output)
    store.load(uploads_df.filter("file_id < 8")).load(uploads_df).load(uploads_df)
    assert_same_rows(store.forms(), get_expected_accepted_forms(awkward_dir))
    assert len(output.committed()) == 2


def test_validation_report(spark, data_dir):
    expected = []
    for upload in brute_force.read_rows(data_dir, "application_uploads"):
        header, lines = brute_force.split_file(upload["content"])
        outcomes = Counter(
            brute_force.parse_form(header, fields)[0] for _, _, fields in lines
        )
        counts = [
            outcomes[outcome]
            for outcome in ("accepted", "bad_shape", "bad_number", "no_id")
        ]
        missing = set(brute_force.FORM_TYPES) - set(header)
        extra = set(header) - set(brute_force.FORM_TYPES)
        expected.append(
            (
                upload["file_id"],
                *counts,
                ",".join(sorted(missing)),
                ",".join(sorted(extra)),
            )
        )
    assert_same_rows(uploads.upload_validation_report(spark, data_dir), expected)


def test_types_are_inferred_per_file(spark, data_dir):
    def infer_type(fields):
        if all(
            field
            and re.fullmatch(" *[+-]?[0-9]+ *", field)
            and -(2**63) <= int(field) < 2**63
            for field in fields
        ):
            return "bigint"
        is_numeric = all(
            field is None or brute_force.as_decimal(field) is not None
            for field in fields
        )
        return "double" if is_numeric else "string"

    file_counts = Counter()
    row_counts = Counter()
    null_counts = Counter()
    for upload in brute_force.read_rows(data_dir, "application_uploads"):
        header, lines = brute_force.split_file(upload["content"])
        columns = list(zip(*(fields for _, _, fields in lines if fields)))
        for name in set(header) if columns else ():
            fields = columns[header.index(name)]
            key = name, infer_type(fields)
            file_counts[key] += 1
            row_counts[key] += len(fields)
            null_counts[key] += fields.count(None)
    expected = [
        (*key, file_counts[key], row_counts[key], null_counts[key])
        for key in file_counts
    ]
    assert_same_rows(uploads.upload_type_inference(spark, data_dir), expected)


def test_large_file_is_parsed_across_multiple_partitions(spark):
    n_lines = 40 * LINES_PER_BLOCK
    file_df = spark.sql(
        f"SELECT 1L AS file_id, NULL AS sent_at, 'sk_id_curr' || repeat('\\n7', {n_lines}) AS content"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in parse_lines(file_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == n_lines and max(partition_sizes) < n_lines / 3
