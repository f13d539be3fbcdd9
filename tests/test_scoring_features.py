"""Tests that raw features are cleaned in batches and produce the same scores as prepared examples."""

import math

import pytest

from scoreframe.learning.boosting import FEATURES_COL, prepare_examples
from tests.support import get_physical_plan, to_tuples
from tests.test_long_fits import SETTINGS, make_booster

EDGE_VALUES_BY_TYPE = {
    "double": [
        None,
        math.nan,
        -0.0,
        0.3,
        1e-50,
        1e38,
        2e38,
        -3.4e38,
        1e39,
        -1e39,
        math.inf,
        -math.inf,
    ],
    "bigint": [None, -1, 0, 1, 2**62],
}


@pytest.fixture(scope="module")
def trees(spark):
    return make_booster(spark).fit(SETTINGS).trees


@pytest.mark.parametrize("kind", EDGE_VALUES_BY_TYPE)
def test_raw_feature_scores_match_prepared_examples_without_per_element_lambda(
    spark, trees, kind
):
    features = [
        None,
        *(
            [first, second, first]
            for first in EDGE_VALUES_BY_TYPE[kind]
            for second in EDGE_VALUES_BY_TYPE[kind]
        ),
    ]
    raw_df = spark.createDataFrame(
        [(row,) for row in features], f"`{FEATURES_COL}` array<{kind}>"
    ).coalesce(1)
    scores_df = trees.score(raw_df, "p").select("p")
    assert "lambdafunction" not in get_physical_plan(scores_df)
    assert to_tuples(scores_df) == to_tuples(
        trees.score(prepare_examples(raw_df), "p").select("p")
    )
