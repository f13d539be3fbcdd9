"""Tests for feature contract name resolution and the training matrix job's drop list."""

import json
import shutil
import statistics

import pytest
from scoreframe.plans.features import FeatureContract
from scoreframe.plans.preparation import Preprocessor
from scoreframe.queries import matrices, quality, requests
from scoreframe.sources.schemas import APPLICATION_TEST
from tests.support import to_tuples


def test_contract_resolves_duplicate_and_colliding_names():
    contract = FeatureContract(
        {
            "a": ["amt"],
            "b": ["amt", "Car loan"],
            "c": ["amt", "Carloan", "家具", "Target"],
        }
    )
    assert contract.clean_names == [
        "amt_x",
        "amt_y",
        "Carloan",
        "amt",
        "Carloan",
        "",
        "Target",
    ]
    assert [feature.clash for feature in contract] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert contract.columns == [
        "amt_x",
        "amt_y",
        "Carloan_1",
        "amt",
        "Carloan_2",
        "feature_1",
        "Target_1",
    ]
    assert contract.request_keys == [
        "amt_x",
        "amt_y",
        "Carloan",
        "amt",
        None,
        "",
        "Target",
    ]


def test_explicit_drop_list_overrides_default_sparse_columns(
    spark, awkward_dir, output
):
    profile_df = quality.sparse_columns(spark, awkward_dir, output.path)
    sparse_cols = [name for name, *_, dropped in to_tuples(profile_df) if dropped]
    matrices.training_matrix(
        spark, awkward_dir, output.path, drop=["amt_credit"], drop_list_dir=output.path
    )
    assert Preprocessor.load(output / "training_matrix").encoding.dropped == [
        "amt_credit",
        *sparse_cols,
    ]

    matrices.training_matrix(spark, awkward_dir, output.path, drop=["days_employed"])
    encoding = Preprocessor.load(output / "training_matrix").encoding
    assert (
        encoding.dropped == ["days_employed"]
        and sparse_cols
        and set(sparse_cols) < set(encoding.fields)
    )
    with pytest.raises(ValueError, match="shoe_size"):
        matrices.training_matrix(spark, awkward_dir, drop=["shoe_size"])
