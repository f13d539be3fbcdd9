"""Tests that fit preparation converts the examples to blocks once and does not leave them cached."""

from dataclasses import replace

from scoreframe.learning import binning, boosting
from tests.test_long_fits import SETTINGS, make_booster


def test_bin_fitting_and_binning_share_one_row_conversion(spark, monkeypatch):
    converted_count = spark.sparkContext.accumulator(0)
    conversions = []

    def count_block_rows(block):
        converted_count.add(len(block["label"]))
        return block

    def spy_as_blocks(df):
        conversions.append((df, binning.as_blocks(df).map(count_block_rows)))
        return conversions[-1][1]

    monkeypatch.setattr(boosting, "as_blocks", spy_as_blocks)
    make_booster(spark).fit(replace(SETTINGS, round_limit=1))
    ((df, blocks),) = conversions
    assert converted_count.value == df.count()
    assert not blocks.is_cached
