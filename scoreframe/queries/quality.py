"""Data quality checks on the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreframe.operators.medians import approximate_medians, exact_medians
from scoreframe.operators.profiling import audit_keys, deduplicate_with_counts
from scoreframe.operators.shaping import get_numeric_columns, union_tables
from scoreframe.plans.preparation import save_drop_list
from scoreframe.runtime import map_concurrently
from scoreframe.sources.csv_files import read_export, write_csv
from scoreframe.sources.inputs import Inputs, union_splits
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    APPLICATION_TRAIN,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_ID,
    HISTORY_TABLES,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    TARGET,
    TableSchema,
)

SPARSE_COLUMNS_DIR = "sparse_columns"


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input's shape and the duplicate, null-key and orphaned rows that would distort the features."""
    inputs = Inputs(spark, data_dir)
    tables = (*APPLICATION_TABLES, *HISTORY_TABLES)
    inputs.open(*tables)
    applicant_ids_df = inputs.applicants().select(APPLICANT_ID)

    def audit_table(table: TableSchema) -> DataFrame:
        if table == BUREAU_BALANCE:
            metrics_df = audit_keys(inputs[table], CREDIT_ID, inputs[BUREAU])
        else:
            metrics_df = audit_keys(
                inputs[table],
                APPLICANT_ID,
                applicant_ids_df if table in HISTORY_TABLES else None,
            )
        return metrics_df.select(lit(table.name).alias("table_name"), "*")

    return union_tables(map(audit_table, tables))


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical payment rows and count the copies. Partial payments of an instalment stay separate."""
    return deduplicate_with_counts(Inputs(spark, data_dir)[INSTALLMENTS_PAYMENTS])


def sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each application column's missing rate and save the list of columns too sparse to train on."""
    applications_df = Inputs(spark, data_dir)[APPLICATION_TRAIN]
    return save_drop_list(
        applications_df, VersionedOutput(spark, output_dir) / SPARSE_COLUMNS_DIR
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric application column for the train and test splits."""

    def compute_medians(applications_df: DataFrame) -> DataFrame:
        return exact_medians(
            applications_df,
            get_numeric_columns(applications_df, without=[APPLICANT_ID, TARGET]),
        )

    return union_splits(
        *map_concurrently(
            spark, compute_medians, Inputs(spark, data_dir).open(*APPLICATION_TABLES)
        )
    )


def approx_payment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each numeric payment column without shuffling the input rows."""
    payments_df = Inputs(spark, data_dir)[INSTALLMENTS_PAYMENTS]
    return approximate_medians(
        payments_df, get_numeric_columns(payments_df, without=[APPLICANT_ID, LOAN_ID])
    )


def bureau_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the bureau table to CSV, including free-text notes, and read it back."""
    bureau_df = Inputs(spark, data_dir)[BUREAU]
    version = (VersionedOutput(spark, output_dir) / "bureau_export").draft()
    write_csv(bureau_df, version.path_of("bureau.csv"))
    version.commit()
    return read_export(spark, version.path_of("bureau.csv"), bureau_df.schema)
