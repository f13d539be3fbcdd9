"""Tests for loading and scoring a model with the maximum number of boosting rounds."""

import math

import pytest
from pyspark.sql.functions import explode, lit, regexp_replace, sequence

from scoreframe.learning.boosting import MAX_ROUNDS, BoostedTrees, BoostingSettings
from tests.test_long_fits import make_examples, make_booster


def get_used_heap_mb(spark):
    spark._jvm.System.gc()
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    return (runtime.totalMemory() - runtime.freeMemory()) / 1e6


def test_max_rounds_model_loads_with_low_heap_usage_and_scores_correctly(
    spark, tmp_path
):
    settings = BoostingSettings(
        round_limit=1, learning_rate=1e-4, min_leaf_rows=2, min_leaf_curvature=0
    )
    small_model = make_booster(spark).fit(settings).trees
    small_dir = tmp_path / "one"
    large_dir = tmp_path / "many"
    small_model.save(spark, str(small_dir))
    for table in ("data", "treesMetadata"):
        tree_ids = explode(sequence(lit(0), lit(MAX_ROUNDS - 1)))
        df = spark.read.parquet(str(small_dir / table))
        df.withColumn(df.columns[0], tree_ids).write.parquet(str(large_dir / table))
    metadata = regexp_replace("value", '"numTrees": ?1', f'"numTrees":{MAX_ROUNDS}')
    spark.read.text(str(small_dir / "metadata")).select(metadata).write.text(
        str(large_dir / "metadata")
    )

    heap_before_mb = get_used_heap_mb(spark)
    large_model = BoostedTrees.load(spark, str(large_dir))
    assert get_used_heap_mb(spark) - heap_before_mb < 25
    scored_rows = large_model.score(
        small_model.score(make_examples(spark).filter("id < 20").coalesce(1), "one"),
        "many",
    ).collect()
    assert large_model.rounds == MAX_ROUNDS
    for row in scored_rows:
        assert math.log(row.many / (1 - row.many)) == pytest.approx(
            MAX_ROUNDS * math.log(row.one / (1 - row.one))
        )
