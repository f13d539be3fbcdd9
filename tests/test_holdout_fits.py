"""Tests that a holdout split stores each class in separate files without affecting the fitted model."""

from scoreframe.learning.validation import Protocol
from scoreframe.plans.training import HoldoutSplit
from scoreframe.sources.schemas import APPLICANT_ID, TARGET
from tests.test_long_fits import SETTINGS, make_examples
from tests.test_stored_classes import count_classes_per_file


def test_stored_holdout_has_one_class_per_file(spark, output):
    holdout = HoldoutSplit.split(
        make_examples(spark).withColumnsRenamed({"id": APPLICANT_ID, "label": TARGET})
    )
    stored = holdout.stored(output)
    assert count_classes_per_file(stored.shuffled) == {1}
    assert (
        stored.fit(Protocol(SETTINGS)).train_losses
        == holdout.fit(Protocol(SETTINGS)).train_losses
    )
