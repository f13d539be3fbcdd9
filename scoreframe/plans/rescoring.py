"""Incrementally merge monthly batches of all six history tables into the stored features, and rescore.

In addition to the five feature tables that training and scoring load, each history version stores their
additive partial aggregates and the applicant-to-bureau-credit mapping. New batches are merged into those,
so old raw rows are never reread. Each batch commits a new version atomically, and replayed batches are
detected by name. The first batch is the initial load of all existing history.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from scoreframe.operators.joins import salted_left_join, salted_semi_join
from scoreframe.operators.rollups import Rollup, FeatureTable
from scoreframe.operators.shaping import union_tables
from scoreframe.plans.history import (
    BLOCK_TABLES,
    HISTORY_DIR,
    HistoryFeatures,
    Tables,
    collect_history_categories,
    build_credit_mean_measures,
    build_table_rollups,
)
from scoreframe.plans.model import MODEL_DIR, RiskModel
from scoreframe.runtime import map_concurrently
from scoreframe.sources.layers import LayeredTable
from scoreframe.sources.outputs import VersionedOutput, OutputVersion
from scoreframe.sources.schemas import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_ID,
    TableSchema,
)

RESCORED_DIR = "rescored"
"""Subdirectory of a run's output that holds the scores after the latest batch."""

_CREDIT_OWNERS_TABLE = "holdings"
_REFRESHED_TABLE = "refreshed"


def merge_history(
    tables: Tables, batch_name: str, output: VersionedOutput
) -> HistoryFeatures:
    """Merge a batch of all history tables into ``output`` and return the resulting history features."""
    previous = output.latest()
    if previous and "deliveries" not in previous.facts:
        raise ValueError(
            f"{output.path} was built without totals; merge the history so far into a new folder."
        )
    merged_batches = previous.facts["deliveries"] if previous else []
    if batch_name in merged_batches:
        return HistoryFeatures.read_from(previous)

    categories = collect_history_categories(tables)
    for table, columns in (previous.facts["categories"] if previous else {}).items():
        categories[table] = {
            name: sorted({*values, *columns[name]})
            for name, values in categories[table].items()
        }
    rollups = build_table_rollups(tables, categories)
    credit_owners = tables[BUREAU].select(APPLICANT_ID, CREDIT_ID).dropna()
    version = output.draft()
    credit_owners = version.write(
        (
            credit_owners.unionByName(previous.read(_CREDIT_OWNERS_TABLE))
            if previous
            else credit_owners
        ),
        _CREDIT_OWNERS_TABLE,
    )

    def merge_totals(table: TableSchema) -> DataFrame:
        rollup = rollups[table]
        totals_table = LayeredTable(f"{table.name}_totals", rollup.key)
        totals_table.add(
            rollup.totals(tables[table]), previous, version, rollup.add_totals
        )
        return rollup.add_totals(*totals_table.layers(version))

    totals = dict(zip(rollups, map_concurrently(output.spark, merge_totals, rollups)))
    blocks = {
        block: rollups[table].finish(totals[table])
        for block, table in BLOCK_TABLES.items()
    }
    history = HistoryFeatures(
        blocks | {"bureau": _build_bureau_block(rollups, totals, credit_owners)}
    ).write_to(version)
    affected_dfs = [tables[table] for table in BLOCK_TABLES.values()]
    affected_dfs.append(
        salted_semi_join(credit_owners, tables[BUREAU_BALANCE], CREDIT_ID)
    )
    version.write(
        union_tables(df.select(APPLICANT_ID) for df in affected_dfs).distinct(),
        _REFRESHED_TABLE,
    )
    version.commit(deliveries=[*merged_batches, batch_name], categories=categories)
    return history


def rescore(
    applications: DataFrame,
    tables: Tables,
    batch_name: str,
    training_output: VersionedOutput,
) -> DataFrame:
    """Merge a history batch into ``training_output`` and score ``applications`` before and after with its model.

    Returns the stored result: whether the latest batch ``refreshed`` each applicant, their history row counts
    and their default probabilities. The output metadata records the batches and model used, so the job is
    idempotent: a rerun completes any interrupted step and is otherwise a no-op.
    """
    merge_history(tables, batch_name, training_output / HISTORY_DIR)
    versions = (training_output / HISTORY_DIR).versions()
    model = RiskModel.load(training_output / MODEL_DIR)
    latest_version = next(versions)
    lineage = {
        "deliveries": latest_version.facts["deliveries"],
        "model": model.trees.identity,
    }
    existing_scores = (training_output / RESCORED_DIR).latest()
    if existing_scores and existing_scores.facts == lineage:
        return existing_scores.read()

    def score_version(version: OutputVersion, suffix: str) -> DataFrame:
        prepared = model.preparation.prepare(
            applications, HistoryFeatures.read_from(version).narrowed_to(applications)
        )
        row_count = sum(
            coalesce(count, lit(0))
            for count in model.preparation.contract.history_counts()
        )
        scored = model.trees.score(prepared, f"prediction_{suffix}")
        return scored.select(
            APPLICANT_ID,
            row_count.cast("bigint").alias(f"rows_{suffix}"),
            f"prediction_{suffix}",
        )

    refreshed = latest_version.read(_REFRESHED_TABLE).withColumn(
        _REFRESHED_TABLE, lit(True)
    )
    comparison = score_version(next(versions, latest_version), "before").join(
        score_version(latest_version, "after"), APPLICANT_ID
    )
    flagged = comparison.join(refreshed, APPLICANT_ID, "left").fillna(
        {_REFRESHED_TABLE: False}
    )
    columns = [
        APPLICANT_ID,
        _REFRESHED_TABLE,
        "rows_before",
        "rows_after",
        "prediction_before",
        "prediction_after",
    ]
    return (training_output / RESCORED_DIR).write(flagged.select(columns), **lineage)


def _build_bureau_block(
    rollups: Mapping[TableSchema, Rollup],
    totals: Mapping[TableSchema, DataFrame],
    credit_owners: DataFrame,
) -> FeatureTable:
    """Build the bureau features, recomputing the non-additive means from the stored per-credit aggregates."""
    per_credit = rollups[BUREAU_BALANCE].finish(totals[BUREAU_BALANCE])
    balance_rollup = Rollup(APPLICANT_ID, build_credit_mean_measures(per_credit))
    joined_totals = totals[BUREAU].join(
        balance_rollup.totals(
            salted_left_join(credit_owners, per_credit.rows, CREDIT_ID)
        ),
        APPLICANT_ID,
        "left",
    )
    return Rollup(
        APPLICANT_ID, [*rollups[BUREAU].measures, *balance_rollup.measures]
    ).finish(joined_totals)
