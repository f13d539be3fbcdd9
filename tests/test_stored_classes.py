"""Tests that stored examples are partitioned by class, so sampling one class doesn't read the other's features."""

from pyspark.sql.functions import input_file_name

from scoreframe.learning.validation import Folds, Protocol
from tests.support import assert_same_rows
from tests.test_long_fits import make_examples


def count_classes_per_file(shuffled):
    file_labels_df = shuffled.rows.select(
        input_file_name().alias("file"), shuffled.label
    ).distinct()
    return {row["count"] for row in file_labels_df.groupBy("file").count().collect()}


def test_each_fold_file_contains_one_class(spark, output):
    stored = Folds.deal(
        make_examples(spark), "id", "label", Protocol(), output
    ).shuffled
    assert count_classes_per_file(stored) == {1}
    assert_same_rows(
        stored.rows.select("id", "label"), make_examples(spark).select("id", "label")
    )
