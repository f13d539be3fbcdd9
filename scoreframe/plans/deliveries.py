"""Feature stores that merge monthly deliveries incrementally, without rescanning old rows.

Each store holds additive aggregates. Every delivery creates a new version containing only the
affected rows, so a merge that fails partway leaves the previous tables readable. Merges are
idempotent: a delivery whose name has already been merged is skipped. The first delivery is the
initial load of all history to date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from scoreframe.functions.sql_text import quoted
from scoreframe.operators.indicators import build_vocabulary
from scoreframe.operators.joins import salted_left_join, salted_semi_join
from scoreframe.operators.rollups import Rollup, FeatureTable
from scoreframe.operators.shaping import union_tables
from scoreframe.plans.history import (
    BALANCE_MONTH_COUNT,
    BALANCE_SHARE_PREFIXES,
    POS_SHARE_PREFIXES,
    Categories,
    build_balance_rollup,
    build_credit_mean_measures,
    pos_rollup,
)
from scoreframe.runtime import checkpoint_df
from scoreframe.sources.layers import MAX_LAYERS, LayeredTable
from scoreframe.sources.outputs import VersionedOutput, OutputVersion
from scoreframe.sources.schemas import APPLICANT_ID, CREDIT_ID


class PosFeatureStore:
    """Incremental store of point-of-sale (POS) and cash loan features per applicant."""

    def __init__(self, output: VersionedOutput, max_layers: int = MAX_LAYERS) -> None:
        self._output = output
        self._totals = LayeredTable("totals", APPLICANT_ID, max_layers)

    def merge(self, balances: DataFrame, delivery_name: str) -> None:
        """Merge a delivery into the store. A previously unseen status adds a feature for all applicants."""
        previous_version = self._output.latest()
        if delivery_name in _get_merged_deliveries(previous_version):
            return
        statuses = _merge_status_categories(
            previous_version, balances, list(POS_SHARE_PREFIXES)
        )
        rollup = pos_rollup(balances.schema, statuses)
        version = self._output.draft()
        self._totals.add(
            rollup.totals(balances), previous_version, version, rollup.add_totals
        )
        version.commit(
            deliveries=[*_get_merged_deliveries(previous_version), delivery_name],
            statuses=statuses,
            source=balances.schema.jsonValue(),
        )

    def features(self) -> DataFrame:
        """Return ``sk_id_curr, feature, value`` and each applicant's ``outcome`` in the latest merge."""
        return (
            self._summary("#outcome")
            .melted("#outcome")
            .withColumnRenamed("#outcome", "outcome")
        )

    def summary(self) -> FeatureTable:
        """Return the feature table for the 'pos' history block."""
        return self._summary()

    def _summary(self, *passthrough_cols: str) -> FeatureTable:
        version = self._output.current()
        rollup = pos_rollup(
            StructType.fromJson(version.facts["source"]), version.facts["statuses"]
        )
        *previous_layers, latest_layer = (
            layer.withColumn("#layers", lit(1))
            for layer in self._totals.layers(version)
        )
        totals_df = rollup.add_totals(
            *previous_layers, latest_layer.withColumn("#delivered", lit(1))
        )
        outcome_expr = "CASE WHEN `#delivered` = 0 THEN 'kept' WHEN `#layers` = 1 THEN 'inserted' ELSE 'updated' END"
        return rollup.finish(
            totals_df.withColumn("#outcome", expr(outcome_expr)), *passthrough_cols
        )


class BalanceFeatureStore:
    """Incremental store of monthly balance aggregates per bureau credit and their means per applicant.

    Both tables are written to the same version, so they are always consistent. The mapping of
    credits to applicants must not change between deliveries.
    """

    def __init__(self, output: VersionedOutput, max_layers: int = MAX_LAYERS) -> None:
        self._output = output
        self._credits = LayeredTable("credits", CREDIT_ID, max_layers)
        self._applicants = LayeredTable("applicants", APPLICANT_ID, max_layers)

    def merge(
        self, credits: DataFrame, balances: DataFrame, delivery_name: str
    ) -> None:
        """Merge a delivery of balances and recompute features for the affected applicants."""
        previous_version = self._output.latest()
        if delivery_name in _get_merged_deliveries(previous_version):
            return
        statuses = _merge_status_categories(
            previous_version, balances, list(BALANCE_SHARE_PREFIXES)
        )
        rollup = build_balance_rollup(statuses)
        version = self._output.draft()
        delta_df = self._credits.add(
            rollup.totals(balances), previous_version, version, rollup.add_totals
        )

        credit_keys_df = credits.select(APPLICANT_ID, CREDIT_ID)
        if previous_version:
            credit_keys_df = checkpoint_df(
                salted_semi_join(
                    credit_keys_df,
                    salted_semi_join(credit_keys_df, delta_df, CREDIT_ID),
                    APPLICANT_ID,
                )
            )
        credit_features = self._per_credit(version, rollup)
        updates = Rollup(
            APPLICANT_ID, build_credit_mean_measures(credit_features)
        ).summarize(salted_left_join(credit_keys_df, credit_features.rows, CREDIT_ID))
        self._applicants.add(
            updates.rows,
            previous_version,
            version,
            partial(self._newest_rows, previous_version, updates.features),
        )
        version.commit(
            deliveries=[*_get_merged_deliveries(previous_version), delivery_name],
            statuses=statuses,
            features=updates.features,
        )

    def credit_summary(self) -> FeatureTable:
        """Return the features of every credit."""
        version = self._output.current()
        return self._per_credit(
            version, build_balance_rollup(version.facts["statuses"])
        )

    def applicant_features(self) -> DataFrame:
        """Return ``sk_id_curr, feature, value`` and whether the latest merge ``refreshed`` the applicant."""
        version = self._output.current()
        feature_names = version.facts["features"]
        latest_df = self._newest_rows(
            version, feature_names, *self._applicants.layers(version)
        )
        return FeatureTable(latest_df, APPLICANT_ID, feature_names).melted("refreshed")

    def _per_credit(self, version: OutputVersion, rollup: Rollup) -> FeatureTable:
        return rollup.finish(rollup.add_totals(*self._credits.layers(version)))

    def _newest_rows(
        self, version: OutputVersion, feature_names: Sequence[str], *layers: DataFrame
    ) -> DataFrame:
        """Return each applicant's latest row, flagged as ``refreshed`` if it comes from the last layer."""
        combined_df = union_tables(
            _align_feature_struct(
                FeatureTable(layer_df, APPLICANT_ID, metadata["features"]),
                feature_names,
            ).withColumn("layer", lit(layer_number))
            for layer_number, (layer_df, metadata) in enumerate(
                zip(layers, self._applicants.facts(version)), start=1
            )
        )
        is_refreshed = (F.max("layer") == len(layers)).alias("refreshed")
        latest_df = combined_df.groupBy(APPLICANT_ID).agg(
            max_by("features", "layer").alias("features"), is_refreshed
        )
        return latest_df.select(APPLICANT_ID, "features.*", "refreshed")


def _get_merged_deliveries(version: OutputVersion | None) -> list[str]:
    return version.facts["deliveries"] if version else []


def _merge_status_categories(
    previous_version: OutputVersion | None, df: DataFrame, columns: list[str]
) -> Categories:
    known_statuses = previous_version.facts["statuses"] if previous_version else {}
    return {
        column: sorted({*values, *known_statuses.get(column, ())})
        for column, values in build_vocabulary(df, columns).items()
    }


def _align_feature_struct(
    table: FeatureTable, feature_names: Sequence[str]
) -> DataFrame:
    """Pack the given features into a struct. A new status's share is 0 for applicants with balances, else null."""
    default_expr = f"IF({quoted(table.columns[BALANCE_MONTH_COUNT])} IS NULL, NULL, 0D)"
    field_exprs = (
        f"{quoted(table.columns[feature]) if feature in table.columns else default_expr} AS {quoted(column)}"
        for feature, column in replace(table, features=feature_names).columns.items()
    )
    return table.rows.selectExpr(
        APPLICANT_ID, f"struct({', '.join(field_exprs)}) AS features"
    )
