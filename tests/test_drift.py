"""Tests for drift between train and test applicants, using values that can be checked by hand."""

from scoreframe.operators.shaping import create_local_df
from scoreframe.plans.drift import compute_split_drift
from scoreframe.plans.features import FeatureContract
from scoreframe.plans.history import HistoryFeatures
from scoreframe.plans.preparation import FormEncoding, Preprocessor
from scoreframe.sources.inputs import union_splits
from tests.support import assert_same_rows

FORM_SCHEMA = "sk_id_curr bigint, years double, days_employed bigint, housing string"


def test_drift_compares_values_before_imputation_and_categories_by_proportion(spark):
    train = [
        (1, 2.0, -10, "rent"),
        (2, 6.0, -30, "rent"),
        (3, None, 365243, "rent"),
        (4, float("nan"), 0, "own"),
    ]
    test = [
        (5, 10.0, -20, "rent"),
        (6, None, -20, "own"),
        (7, None, -20, None),
        (8, None, -20, "boat"),
    ]
    train = create_local_df(spark, train, FORM_SCHEMA)
    test = create_local_df(spark, test, FORM_SCHEMA)
    encoding = FormEncoding.fit(train, drop=[])
    preprocessor = Preprocessor(
        encoding, FeatureContract.of(encoding.fields, HistoryFeatures({}))
    )
    assert_same_rows(
        compute_split_drift(
            union_splits(train, test), preprocessor, HistoryFeatures({})
        ).drop("block"),
        [
            ("years", 0.5, 0.75, 4.0, 10.0, 3.0, None),
            ("days_employed", 0.5, 0.0, -20.0, -20.0, 0.0, None),
            ("housing", 0.0, 0.25, None, None, None, 0.5),
        ],
    )
