"""Tests that history is never broadcast, regardless of Spark's size estimate, as it scales with applicant count."""

import re

import pytest

from scoreframe.plans.training import TrainingSet
from scoreframe.sources.inputs import Inputs
from tests.support import get_physical_plan


@pytest.mark.parametrize("stored", [True, False])
def test_history_is_joined_to_applications_without_broadcast(
    spark, awkward_dir, output, stored
):
    training_set = TrainingSet.build(
        Inputs(spark, awkward_dir), output if stored else None
    )
    joins = re.findall(r"(\w+Join) \[sk_id_curr", get_physical_plan(training_set.rows))
    assert set(joins) == {"SortMergeJoin"} and len(joins) >= len(
        training_set.history.blocks
    )
