"""Tests for input tables, CSV I/O and versioned outputs."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from scoreframe.operators.shaping import nan_to_null, create_local_df
from scoreframe.queries import history, quality
from scoreframe.runtime import session_settings
from scoreframe.sources import schemas
from scoreframe.sources.csv_files import publish_csv, read_csv, read_export, write_csv
from scoreframe.sources.inputs import Inputs
from tests import brute_force
from tests.support import assert_same_rows, to_tuples

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(scope="module")
def csv_dir(lender_dir, tmp_path_factory):
    """Write the lender's tables as CSV files with upper-case names and ``NA`` for missing values."""
    directory = tmp_path_factory.mktemp("csv")
    for table in (*schemas.APPLICATION_TABLES, *schemas.HISTORY_TABLES):
        with open(
            directory / f"{table.name.upper()}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(map(str.upper, table.types))
            for row in brute_force.read_rows(lender_dir, table.name):
                writer.writerow(
                    "NA" if value is None else value for value in row.values()
                )
    return str(directory)


def test_csv_inputs_match_parquet_inputs(spark, lender_dir, csv_dir):
    csv_df = Inputs(spark, csv_dir).applicants()
    parquet_df = Inputs(spark, lender_dir).applicants()
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(csv_df, nan_to_null(parquet_df))
    assert_same_rows(
        history.history_feature_tables(spark, csv_dir),
        history.history_feature_tables(spark, lender_dir),
    )


@pytest.mark.parametrize(
    ("note", "split"), [('say "hi", twice', True), ("two\nlines", False)]
)
def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, note, split):
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("id", "note"), *((row_id, note) for row_id in range(500))]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(
            spark,
            str(tmp_path / "t.csv"),
            {"id": "bigint", "note": "string"},
            multiline=True,
        )
        assert (df.selectExpr("spark_partition_id()").distinct().count() > 1) == split
        assert_same_rows(df, [(row_id, note) for row_id in range(500)])


def test_undeclared_csv_column_types_are_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "﻿ID,Whole,Part, Word,Empty\r\n7.0,1,1,1,NA\r\n8,null,2e1,x,\r\n", "utf-8"
    )
    df = read_csv(spark, str(tmp_path / "t.csv"), {"id": "bigint"})
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,whole:bigint,part:double,word:string,empty:double>"
    )
    assert to_tuples(df) == [(7, 1, 1.0, "1", None), (8, None, 20.0, "x", None)]


def test_text_in_declared_numeric_column_raises(spark, tmp_path):
    (tmp_path / "t.csv").write_text("amount\nplenty\n")
    with pytest.raises(
        SPARK_JOB_ERRORS, match="amount needs double values but holds: plenty"
    ):
        read_csv(spark, str(tmp_path / "t.csv"), {"amount": "double"}).collect()


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("sk_id_bureau,months_balance\n1,0\n")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="bureau_balance lacks the columns status"):
        inputs[schemas.BUREAU_BALANCE]
    with pytest.raises(FileNotFoundError, match="no bureau as"):
        inputs[schemas.BUREAU]


def test_schema_config_overrides_required_columns(spark, tmp_path):
    (tmp_path / "previous_application.csv").write_text(
        "SK_ID_PREV,SK_ID_CURR,RATE,SHOP\n1,7,0.5,a\n2,7,NA,b\n"
    )
    (tmp_path / "schemas.json").write_text(
        '{"previous_application": {"required": ["sk_id_prev", "sk_id_curr"]}}'
    )
    assert_same_rows(
        history.previous_application_features(spark, str(tmp_path)),
        [
            (7, "sk_id_prev", 2),
            (7, "rate", 0.5),
            (7, "shop_a", 0.5),
            (7, "shop_b", 0.5),
        ],
    )


def test_csv_round_trip_preserves_bureau_records(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "bureau")
    expected = [
        tuple(
            None if value == "" or value != value else value for value in row.values()
        )
        for row in rows
    ]
    assert sorted(
        to_tuples(quality.bureau_csv_roundtrip(spark, data_dir)), key=repr
    ) == sorted(expected, key=repr)


edge_case_texts = st.text('a ,"\\\r\n\t#\x00﻿é', min_size=1, max_size=5)


@given(
    st.lists(
        st.tuples(edge_case_texts, st.floats(allow_nan=False), edge_case_texts),
        min_size=50,
    )
)
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
def test_csv_round_trip_preserves_arbitrary_text_and_numbers(
    spark, tmp_path_factory, rows
):
    df = create_local_df(spark, rows, "first string, figure double, last string")
    path = str(tmp_path_factory.mktemp("trip") / "out")
    write_csv(df, path)
    assert sorted(to_tuples(read_export(spark, path, df.schema))) == sorted(rows)


def test_read_export_rejects_mismatched_headers(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path / "out"))
    with pytest.raises(SPARK_JOB_ERRORS):
        read_export(spark, str(tmp_path / "out"), "other bigint").collect()


def test_published_export_is_immutable(spark, output):
    publish_csv(spark.range(3), output.folder, "first")
    publish_csv(spark.range(5), output.folder, "second")
    assert (
        publish_csv(spark.range(3).repartition(2), output.folder, "first").count() == 3
    )
    with pytest.raises(FileExistsError):
        publish_csv(spark.range(1, 4), output.folder, "first")
    assert output.folder.names() == ["first", "second"]


def test_rerun_replaces_output_only_on_success(spark, output):
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(spark.range(3))
    with pytest.raises(SPARK_JOB_ERRORS):
        output.write_all(
            {
                "rows": spark.range(9),
                "more": spark.range(1).selectExpr("string(raise_error('stop')) AS x"),
            }
        )
    assert output.read().count() == 3
    output.write(spark.range(2))
    assert output.read().count() == 2


def test_history_tables_are_replaced_and_their_shapes_reported(
    spark, awkward_dir, output
):
    first_run = to_tuples(
        history.history_feature_tables(spark, awkward_dir, output.path)
    )
    assert_same_rows(
        history.history_feature_tables(spark, awkward_dir, output.path), first_run
    )
    shapes = {
        name: shape for name, *shape in to_tuples((output / "history_shapes").read())
    }
    cards_df = (output / "history").read("card")
    assert shapes["bureau_balance"] == [161, 3] and shapes["history/card"] == [
        cards_df.count(),
        len(cards_df.columns),
    ]
    assert len(shapes) == 11


def test_output_path_defaults_to_checkpoint_dir(spark, awkward_dir):
    (file,) = quality.sparse_columns(spark, awkward_dir).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
