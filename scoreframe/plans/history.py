"""History features: the six history tables aggregated into five blocks with one row per applicant."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from scoreframe.operators.indicators import build_vocabulary
from scoreframe.operators.joins import build_key_filter, salted_left_join
from scoreframe.operators.profiling import table_shapes
from scoreframe.operators.rollups import (
    Measure,
    Rollup,
    FeatureTable,
    build_numeric_measures,
    count_measure,
    mean_measure,
    build_share_measures,
)
from scoreframe.operators.shaping import union_tables, get_string_columns
from scoreframe.runtime import map_concurrently, run_concurrently
from scoreframe.sources import schemas
from scoreframe.sources.buckets import BucketSpec
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.outputs import VersionedOutput, OutputVersion
from scoreframe.sources.schemas import APPLICANT_ID, CREDIT_ID, LOAN_ID

log = logging.getLogger(__name__)

HISTORY_DIR = "history"
"""Subdirectory of a run's output folder that stores the history features."""

# Naming conventions for history features. A share is named with its column's prefix followed by the
# category; string columns of previous applications use the column name and an underscore as the prefix.
BUREAU_SHARE_PREFIXES = {
    "credit_active": "ca__",
    "credit_currency": "cu__",
    "credit_type": "ty__",
}
BALANCE_SHARE_PREFIXES = {"status": "avg_buro_buro_bal_status_"}
POS_SHARE_PREFIXES = {"name_contract_status": ""}
CARD_SHARE_PREFIXES = {"name_contract_status": "cc_bal_cc_bal_status__"}
BALANCE_MEAN_MONTH = "avg_buro_months_balance"
BALANCE_MONTH_COUNT = "avg_buro_buro_count"
CARD_PREFIX = "cc_bal_"
INSTALLMENT_PREFIX = "inst_"

# The tables that join directly on the applicant id, and the id column counted in each.
HISTORY_COUNTS = {
    "bureau_rows": (schemas.BUREAU, CREDIT_ID),
    "previous_rows": (schemas.PREVIOUS_APPLICATION, LOAN_ID),
    "pos_rows": (schemas.POS_CASH_BALANCE, LOAN_ID),
    "card_rows": (schemas.CREDIT_CARD_BALANCE, LOAN_ID),
    "installment_rows": (schemas.INSTALLMENTS_PAYMENTS, LOAN_ID),
}

# The feature that holds an applicant's row count in each block.
COUNT_FEATURES = {
    "bureau": CREDIT_ID,
    "previous": LOAN_ID,
    "pos": LOAN_ID,
    "card": CARD_PREFIX + LOAN_ID,
    "installments": INSTALLMENT_PREFIX + LOAN_ID,
}

Categories = Mapping[str, Sequence[str]]
Tables = Inputs | Mapping[schemas.TableSchema, DataFrame]


def build_balance_rollup(statuses: Categories) -> Rollup:
    """Build the per-credit rollup of bureau balances: mean month, status shares and month count."""
    return Rollup(
        CREDIT_ID,
        [
            mean_measure("months_balance", BALANCE_MEAN_MONTH),
            *build_share_measures(statuses, BALANCE_SHARE_PREFIXES),
            count_measure("months_balance", BALANCE_MONTH_COUNT),
        ],
    )


def credit_rollup(credits: StructType, categories: Categories) -> Rollup:
    """Build the per-applicant rollup of bureau credits, excluding monthly balances: count, means and category shares."""
    share_measures = build_share_measures(categories, BUREAU_SHARE_PREFIXES)
    return Rollup(
        APPLICANT_ID,
        build_numeric_measures(credits, APPLICANT_ID, CREDIT_ID) + share_measures,
    )


def previous_rollup(applications: StructType, categories: Categories) -> Rollup:
    """Build the per-applicant rollup of previous applications: count, means and category shares."""
    share_measures = build_share_measures(categories, _get_default_prefixes(categories))
    return Rollup(
        APPLICANT_ID,
        build_numeric_measures(applications, APPLICANT_ID, LOAN_ID) + share_measures,
    )


def card_rollup(statements: StructType, statuses: Categories) -> Rollup:
    """Build the per-applicant rollup of credit card statements: row count, means and status shares."""
    share_measures = build_share_measures(statuses, CARD_SHARE_PREFIXES)
    return Rollup(
        APPLICANT_ID,
        build_numeric_measures(statements, APPLICANT_ID, LOAN_ID, CARD_PREFIX)
        + share_measures,
    )


def pos_rollup(balances: StructType, statuses: Categories) -> Rollup:
    """Build the per-applicant rollup of monthly POS and cash loan balances: row count, means and status shares."""
    return Rollup(
        APPLICANT_ID,
        build_numeric_measures(balances, APPLICANT_ID, LOAN_ID)
        + build_share_measures(statuses, POS_SHARE_PREFIXES),
    )


def build_installment_rollup(payments: StructType) -> Rollup:
    """Build the per-applicant rollup of installment payments: row count and means."""
    return Rollup(
        APPLICANT_ID,
        build_numeric_measures(payments, APPLICANT_ID, LOAN_ID, INSTALLMENT_PREFIX),
    )


def get_previous_share_prefixes(applications: DataFrame) -> dict[str, str]:
    """Return the share prefixes for previous applications, treating all non-id string columns as categorical."""
    return _get_default_prefixes(
        get_string_columns(applications, without=[APPLICANT_ID, LOAN_ID])
    )


def get_share_prefixes(inputs: Tables) -> dict[schemas.TableSchema, dict[str, str]]:
    """Return the share prefix of each categorical column, keyed by history table."""
    return {
        schemas.BUREAU: BUREAU_SHARE_PREFIXES,
        schemas.BUREAU_BALANCE: BALANCE_SHARE_PREFIXES,
        schemas.PREVIOUS_APPLICATION: get_previous_share_prefixes(
            inputs[schemas.PREVIOUS_APPLICATION]
        ),
        schemas.POS_CASH_BALANCE: POS_SHARE_PREFIXES,
        schemas.CREDIT_CARD_BALANCE: CARD_SHARE_PREFIXES,
    }


def collect_history_categories(tables: Tables) -> dict[str, Categories]:
    """Collect each categorical column's distinct values, keyed by table name with columns in schema order."""
    prefixes = get_share_prefixes(tables)

    def collect_table_categories(table: schemas.TableSchema) -> tuple[str, Categories]:
        df = tables[table]
        return table.name, build_vocabulary(
            df, [name for name in df.columns if name in prefixes[table]]
        )

    return dict(
        map_concurrently(
            tables[schemas.BUREAU].sparkSession, collect_table_categories, prefixes
        )
    )


def build_table_rollups(
    tables: Tables, categories: Mapping[str, Categories]
) -> dict[schemas.TableSchema, Rollup]:
    """Build a standalone rollup for each of the six history tables."""
    rollup_builders = {
        schemas.BUREAU: credit_rollup,
        schemas.PREVIOUS_APPLICATION: previous_rollup,
        schemas.POS_CASH_BALANCE: pos_rollup,
        schemas.CREDIT_CARD_BALANCE: card_rollup,
    }
    return {
        table: build_rollup(tables[table].schema, categories[table.name])
        for table, build_rollup in rollup_builders.items()
    } | {
        schemas.BUREAU_BALANCE: build_balance_rollup(
            categories[schemas.BUREAU_BALANCE.name]
        ),
        schemas.INSTALLMENTS_PAYMENTS: build_installment_rollup(
            tables[schemas.INSTALLMENTS_PAYMENTS].schema
        ),
    }


def history_features(tables: Tables) -> dict[str, list[str]]:
    """Return the feature names of each block, reading only the category values."""
    rollups = build_table_rollups(tables, collect_history_categories(tables))
    features_by_block = {
        block: rollups[table].features for block, table in BLOCK_TABLES.items()
    }
    return features_by_block | {
        "bureau": list(
            dict.fromkeys(
                features_by_block["bureau"] + rollups[schemas.BUREAU_BALANCE].features
            )
        )
    }


def build_credit_mean_measures(credit_features: FeatureTable) -> list[Measure]:
    """Build a mean measure for each credit feature. Credits are weighted equally regardless of history length."""
    return [
        mean_measure(column, feature)
        for feature, column in credit_features.columns.items()
    ]


def summarize_balances(balances: DataFrame) -> FeatureTable:
    """Aggregate monthly balances per bureau credit."""
    return build_balance_rollup(
        build_vocabulary(balances, list(BALANCE_SHARE_PREFIXES))
    ).summarize(balances)


def summarize_bureau(credits: DataFrame, balances: DataFrame) -> FeatureTable:
    """Aggregate bureau credits per applicant, including the means of their monthly balance features."""
    return _summarize_credits(
        credits, balances, *_collect_bureau_categories(credits, balances)
    )


def summarize_previous(applications: DataFrame) -> FeatureTable:
    """Aggregate previous applications per applicant, with category shares for all string columns."""
    categories = build_vocabulary(
        applications, list(get_previous_share_prefixes(applications))
    )
    return previous_rollup(applications.schema, categories).summarize(applications)


def summarize_pos(balances: DataFrame) -> FeatureTable:
    """Aggregate monthly POS and cash loan balances per applicant."""
    return pos_rollup(
        balances.schema, build_vocabulary(balances, list(POS_SHARE_PREFIXES))
    ).summarize(balances)


def summarize_cards(statements: DataFrame) -> FeatureTable:
    """Aggregate monthly credit card statements per applicant."""
    return card_rollup(
        statements.schema, build_vocabulary(statements, list(CARD_SHARE_PREFIXES))
    ).summarize(statements)


def summarize_installments(payments: DataFrame) -> FeatureTable:
    """Aggregate installment payments per applicant."""
    return build_installment_rollup(payments.schema).summarize(payments)


def preview_bureau(
    credits: DataFrame, balances: DataFrame, num_applicants: int
) -> FeatureTable:
    """Return :func:`summarize_bureau` for the lowest applicant ids, filtering before aggregation."""
    filtered_credits = credits.filter(
        _build_first_applicants_filter(credits, num_applicants)
    )
    filtered_balances = balances.transform(
        build_key_filter(filtered_credits, CREDIT_ID)
    )
    return _summarize_credits(
        filtered_credits,
        filtered_balances,
        *_collect_bureau_categories(credits, balances),
    )


def preview_previous(applications: DataFrame, num_applicants: int) -> FeatureTable:
    """Return :func:`summarize_previous` for the lowest applicant ids. The filter is pushed down to the scan."""
    summary = summarize_previous(applications)
    return replace(
        summary,
        rows=summary.rows.filter(
            _build_first_applicants_filter(applications, num_applicants)
        ),
    )


def _get_default_prefixes(columns: Iterable[str]) -> dict[str, str]:
    return {column: f"{column}_" for column in columns}


def _build_first_applicants_filter(df: DataFrame, num_applicants: int) -> Column:
    lowest_id_rows = (
        df.select(APPLICANT_ID)
        .dropna()
        .distinct()
        .orderBy(APPLICANT_ID)
        .take(num_applicants)
    )
    return col(APPLICANT_ID).isin([applicant_id for (applicant_id,) in lowest_id_rows])


def _collect_bureau_categories(
    credits: DataFrame, balances: DataFrame
) -> list[Categories]:
    ordered_category_cols = [
        column for column in credits.columns if column in BUREAU_SHARE_PREFIXES
    ]
    return run_concurrently(
        credits.sparkSession,
        lambda: build_vocabulary(credits, ordered_category_cols),
        lambda: build_vocabulary(balances, list(BALANCE_SHARE_PREFIXES)),
    )


def _summarize_credits(
    credits: DataFrame,
    balances: DataFrame,
    categories: Categories,
    statuses: Categories,
) -> FeatureTable:
    credit_features = build_balance_rollup(statuses).summarize(balances)
    measures = [
        *credit_rollup(credits.schema, categories).measures,
        *build_credit_mean_measures(credit_features),
    ]
    return Rollup(APPLICANT_ID, measures).summarize(
        salted_left_join(credits, credit_features.rows, CREDIT_ID)
    )


# Each block's aggregation function and source tables, in the order the blocks are joined to applicants.
_BLOCKS: dict[
    str, tuple[Callable[..., FeatureTable], tuple[schemas.TableSchema, ...]]
] = {
    "bureau": (summarize_bureau, (schemas.BUREAU, schemas.BUREAU_BALANCE)),
    "previous": (summarize_previous, (schemas.PREVIOUS_APPLICATION,)),
    "pos": (summarize_pos, (schemas.POS_CASH_BALANCE,)),
    "card": (summarize_cards, (schemas.CREDIT_CARD_BALANCE,)),
    "installments": (summarize_installments, (schemas.INSTALLMENTS_PAYMENTS,)),
}

BLOCK_TABLES = {block: tables[0] for block, (_, tables) in _BLOCKS.items()}
"""The primary source table of each block, which determines the applicants it contains."""


@dataclass(frozen=True)
class HistoryFeatures:
    """History features for all applicants, keyed by block. ``identity`` is set for persisted features."""

    blocks: Mapping[str, FeatureTable]
    identity: str | None = None

    @classmethod
    def summarize(cls, inputs: Inputs) -> HistoryFeatures:
        """Build the five block aggregations lazily. Only the category values are collected eagerly."""

        def summarize_block(block: str) -> FeatureTable:
            summarize, tables = _BLOCKS[block]
            return summarize(*(inputs[table] for table in tables))

        return cls(
            dict(zip(_BLOCKS, map_concurrently(inputs.spark, summarize_block, _BLOCKS)))
        )

    @classmethod
    def stored(cls, inputs: Inputs, output: VersionedOutput) -> HistoryFeatures:
        """Return the features in ``output``, building them first if they are missing or the input files changed."""
        source_signature = inputs.signature(*schemas.HISTORY_TABLES)
        version = output.latest()
        if version and version.facts.get("source") == source_signature:
            return cls.read_from(version)
        return cls.summarize(inputs).save(output, source=source_signature)

    @classmethod
    def load(cls, output: VersionedOutput) -> HistoryFeatures:
        """Load the tables most recently saved or merged into ``output``."""
        return cls.read_from(output.current())

    def save(self, output: VersionedOutput, **metadata: object) -> HistoryFeatures:
        """Replace the stored tables and return them, so downstream jobs don't rescan the raw history."""
        version = output.draft()
        saved_history = self.write_to(version)
        version.commit(**metadata)
        return saved_history

    @classmethod
    def read_from(cls, version: OutputVersion) -> HistoryFeatures:
        """Read the history features written by :meth:`write_to`."""
        block_features = version.facts["features"].items()
        blocks = {
            block: FeatureTable(version.read(block), APPLICANT_ID, names)
            for block, names in block_features
        }
        return cls(blocks, version.facts.get("identity"))

    def write_to(self, version: OutputVersion) -> HistoryFeatures:
        """Write the five tables to ``version``, bucketed to avoid shuffles in later joins, and read them back."""
        bucket_spec = BucketSpec.like_a_shuffle(version.folder.spark, APPLICANT_ID)
        version.write_all(
            {block: summary.rows for block, summary in self.blocks.items()}, bucket_spec
        )
        version.facts["features"] = {
            block: summary.features for block, summary in self.blocks.items()
        }
        version.facts["identity"] = uuid.uuid4().hex
        return self.read_from(version)

    def narrowed_to(self, forms: DataFrame) -> HistoryFeatures:
        """Prefilter to the applicants in ``forms`` so joining a small batch doesn't sort the entire stored history."""
        key_filter = build_key_filter(forms, APPLICANT_ID)
        return HistoryFeatures(
            {
                block: replace(summary, rows=key_filter(summary.rows))
                for block, summary in self.blocks.items()
            }
        )

    def catalogue(self) -> DataFrame:
        """Profile each feature as ``block, feature, applicants, filled, min_value, mean_value, max_value``."""
        profiles_df = union_tables(
            summary.profile().withColumn("block", lit(block))
            for block, summary in self.blocks.items()
        )
        return profiles_df.selectExpr(
            "block",
            "feature",
            "row_count AS applicants",
            "filled",
            "min_value",
            "mean_value",
            "max_value",
        )


def refresh_history(inputs: Inputs, output: VersionedOutput) -> HistoryFeatures:
    """Rebuild the features in ``output/history``, and log and write table shapes to ``output/history_shapes``."""
    history = HistoryFeatures.summarize(inputs).save(
        output / HISTORY_DIR, source=inputs.signature(*schemas.HISTORY_TABLES)
    )
    tables = {table.name: inputs[table] for table in schemas.HISTORY_TABLES}
    tables |= {
        f"history/{block}": summary.rows for block, summary in history.blocks.items()
    }
    for shape in (output / "history_shapes").write(table_shapes(tables)).collect():
        log.info("%s: %d rows, %d columns", *shape)
    return history


def with_history_counts(applicants_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add each applicant's count of non-null ids per history table; null if the applicant has no rows in it."""
    tables, id_cols = zip(*HISTORY_COUNTS.values())
    for count_col, history_df, id_col in zip(
        HISTORY_COUNTS, inputs.open(*tables), id_cols
    ):
        counts_df = history_df.groupBy(APPLICANT_ID).agg(count(id_col).alias(count_col))
        applicants_df = applicants_df.join(counts_df, APPLICANT_ID, "left")
    return applicants_df
