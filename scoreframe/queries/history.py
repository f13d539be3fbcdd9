"""Features from the six history tables.

Means ignore null and NaN, rows are not deduplicated, and categories are matched exactly.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    create_map,
    lit,
    size,
)

from scoreframe.functions.names import cleaned
from scoreframe.functions.sql_text import quoted
from scoreframe.operators.indicators import count_categories, one_hot_encode
from scoreframe.operators.joins import salted_left_join
from scoreframe.operators.running import add_row_numbers
from scoreframe.operators.shaping import nan_to_null, create_local_df, union_tables
from scoreframe.plans import history
from scoreframe.runtime import checkpoint_df, run_concurrently
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.schemas import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_ID,
    CREDIT_CARD_BALANCE,
    INSTALLMENTS_PAYMENTS,
    LOAN_ID,
    POS_CASH_BALANCE,
    PREVIOUS_APPLICATION,
)


def history_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five history feature tables shared by training and scoring; return their catalogue."""
    return history.refresh_history(
        Inputs(spark, data_dir), VersionedOutput(spark, output_dir)
    ).catalogue()


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly balances per bureau credit: mean month, month count and status shares."""
    return history.summarize_balances(Inputs(spark, data_dir)[BUREAU_BALANCE]).melted()


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credits per applicant, including the means of their monthly balance aggregates."""
    return history.summarize_bureau(
        *Inputs(spark, data_dir).open(BUREAU, BUREAU_BALANCE)
    ).melted()


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant: count, means and category shares."""
    return history.summarize_previous(
        Inputs(spark, data_dir)[PREVIOUS_APPLICATION]
    ).melted()


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly POS and cash loan balances per applicant: count, means and status shares."""
    return history.summarize_pos(Inputs(spark, data_dir)[POS_CASH_BALANCE]).melted()


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card statements per applicant: count, means and status shares."""
    return history.summarize_cards(
        Inputs(spark, data_dir)[CREDIT_CARD_BALANCE]
    ).melted()


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payments per applicant: count and means, in wide format."""
    return history.summarize_installments(
        Inputs(spark, data_dir)[INSTALLMENTS_PAYMENTS]
    ).rows


def bureau_with_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each bureau credit to its month count and mean month; both are null if it has no balances."""
    credits, balances = Inputs(spark, data_dir).open(BUREAU, BUREAU_BALANCE)
    balance_summary = balances.groupBy(CREDIT_ID).agg(
        count("months_balance").alias(history.BALANCE_MONTH_COUNT),
        avg("months_balance").alias(history.BALANCE_MEAN_MONTH),
    )
    return salted_left_join(
        credits.select(CREDIT_ID, APPLICANT_ID, "credit_active", "days_credit"),
        balance_summary,
        CREDIT_ID,
    )


def applicant_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per applicant in each history source, to identify thin-file applicants."""
    inputs = Inputs(spark, data_dir)
    counts = history.with_history_counts(
        inputs.applicants().select("split", APPLICANT_ID), inputs
    )
    source_count = size(array_compact(array(*history.HISTORY_COUNTS))).alias("sources")
    return counts.select("split", APPLICANT_ID, *history.HISTORY_COUNTS, source_count)


def payments_with_applicant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each payment the applicant's count of payments with a non-null loan id."""
    payments = nan_to_null(Inputs(spark, data_dir)[INSTALLMENTS_PAYMENTS])
    aggregated = payments.groupBy(APPLICANT_ID).agg(
        count(LOAN_ID).alias("applicant_rows"), count("*").alias("size")
    )
    counts = checkpoint_df(aggregated)
    return salted_left_join(
        payments, counts.drop("size"), APPLICANT_ID, sizes=counts
    ).select(*payments.columns, "applicant_rows")


def summary_preview(
    spark: SparkSession, data_dir: str, applicants: int = 5
) -> DataFrame:
    """Preview the bureau and previous-application features for the first few applicants.

    Only their rows are aggregated, but the share features cover every category in the full tables.
    """
    credits, balances, applications = Inputs(spark, data_dir).open(
        BUREAU, BUREAU_BALANCE, PREVIOUS_APPLICATION
    )
    bureau, previous = run_concurrently(
        spark,
        lambda: history.preview_bureau(credits, balances, applicants),
        lambda: history.preview_previous(applications, applicants),
    )
    blocks = {"bureau": bureau, "previous": previous}
    return union_tables(
        summary.melted().select(lit(block).alias("block"), "*")
        for block, summary in blocks.items()
    )


def bureau_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bureau credits with one-hot encoded status, currency and type; return the indicators as bit strings."""
    encoded, indicators = one_hot_encode(
        Inputs(spark, data_dir)[BUREAU], history.BUREAU_SHARE_PREFIXES
    )
    indicator_mapping = create_local_df(
        spark,
        map(astuple, indicators),
        "column_name string, source_column string, value string",
    )
    saved_tables = (VersionedOutput(spark, output_dir) / "bureau_one_hot").write_all(
        {"credits": encoded, "legend": indicator_mapping}
    )
    bits_sql = ", ".join(
        f"IF({quoted(indicator.column)} = 1, '1', '0')" for indicator in indicators
    )
    return saved_tables["credits"].selectExpr(
        CREDIT_ID, APPLICANT_ID, f"concat({bits_sql}) AS indicators"
    )


def indicator_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every history category with its feature name, to gauge the width of the feature matrix."""
    inputs = Inputs(spark, data_dir)
    prefixes = history.get_share_prefixes(inputs)

    def count_table_categories(
        table_name: str, df: DataFrame, prefix_by_column: dict[str, str]
    ) -> DataFrame:
        prefix = create_map(
            *(lit(text) for pair in prefix_by_column.items() for text in pair)
        )[col("column_name")]
        name_columns = {
            "table_name": lit(table_name),
            "feature": concat(prefix, "value"),
        }
        return count_categories(df, list(prefix_by_column)).withColumns(name_columns)

    counts = union_tables(
        count_table_categories(table.name, df, prefixes[table])
        for table, df in zip(prefixes, inputs.open(*prefixes))
    )
    return add_row_numbers(
        counts, ["table_name", "column_name"], ["value"], "position"
    ).select(
        "table_name",
        "column_name",
        "value",
        (col("position") + 1).alias("position"),
        "row_count",
        "feature",
        cleaned(col("feature")).alias("clean_name"),
    )
