"""Feature drift between a model's training data and a batch of new applicants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from scoreframe.operators.shaping import melt_numeric_columns, melt_string_columns
from scoreframe.plans.features import APPLICATION_BLOCK
from scoreframe.plans.history import HistoryFeatures
from scoreframe.plans.preparation import (
    DAYS_EMPLOYED,
    Preprocessor,
    impute_days_employed,
)
from scoreframe.sources.schemas import APPLICANT_ID

_SPLITS = ("train", "test")


def compute_split_drift(
    forms: DataFrame, preprocessor: Preprocessor, history: HistoryFeatures
) -> DataFrame:
    """Compute drift per ``block`` and ``feature`` between forms whose ``split`` is 'train' and 'test'.

    Form fields are measured before imputation; sentinel values for days employed count as missing.
    Every feature reports its share of missing values in each split. Numeric features also report both means
    and their ``shift``, in training standard deviations. Categorical features instead report ``moved_share``:
    the total variation distance between the splits, treating missing as a separate category.
    """
    encoding = preprocessor.encoding
    cleaned_df = forms.withColumn(DAYS_EMPLOYED, impute_days_employed(None))
    numeric_fields = [
        field for field in encoding.fields if field not in encoding.categorical
    ]
    form_values_df = melt_numeric_columns(
        cleaned_df, ["split"], numeric_fields, "feature"
    ).withColumn("block", lit(APPLICATION_BLOCK))
    prepared_df = preprocessor.contract.melted(
        preprocessor.prepare(forms, history, ["split"]).drop(APPLICANT_ID)
    )
    numeric_df = form_values_df.unionByName(
        prepared_df.filter(col("block") != APPLICATION_BLOCK)
    )
    return _compute_numeric_drift(numeric_df).unionByName(
        _compute_categorical_drift(forms, encoding.categorical),
        allowMissingColumns=True,
    )


def _compute_numeric_drift(values_df: DataFrame) -> DataFrame:
    agg_exprs = [
        f"avg(int(value IS NULL)) FILTER (WHERE split = '{split}') AS {split}_missing_share"
        for split in _SPLITS
    ]
    agg_exprs += [
        f"avg(value) FILTER (WHERE split = '{split}') AS {split}_mean"
        for split in _SPLITS
    ]
    agg_exprs += ["stddev_pop(value) FILTER (WHERE split = 'train') AS deviation"]
    stats_df = values_df.groupBy("block", "feature").agg(*map(expr, agg_exprs))
    return stats_df.withColumn(
        "shift", expr("try_divide(test_mean - train_mean, deviation)")
    ).drop("deviation")


def _compute_categorical_drift(forms: DataFrame, fields: Sequence[str]) -> DataFrame:
    split_counts = dict(forms.groupBy("split").count().collect())
    share_exprs = (
        f"try_divide(count_if(split = '{split}'), {split_counts.get(split, 0)}) AS {split}"
        for split in _SPLITS
    )
    shares_df = (
        melt_string_columns(forms, ["split"], fields, "feature")
        .groupBy("feature", "value")
        .agg(*map(expr, share_exprs))
    )
    agg_exprs = [
        f"sum({split} * int(value IS NULL)) AS {split}_missing_share"
        for split in _SPLITS
    ]
    agg_exprs += ["sum(abs(test - train)) / 2 AS moved_share"]
    return (
        shares_df.groupBy("feature")
        .agg(*map(expr, agg_exprs))
        .withColumn("block", lit(APPLICATION_BLOCK))
    )
