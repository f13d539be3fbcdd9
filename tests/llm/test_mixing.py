"""Tests for source mixing: targets, permutations, and consistency of the usage, block and document outputs."""

from collections import Counter

import numpy as np
import pytest

from scoreframe.llm import queries
from scoreframe.llm.mixing import MixPlan, MixSettings, compute_capped_targets, permuted
from tests.llm.corpora import words
from tests.support import to_tuples

WEIGHTS = {"web": 1, "Books": 5, "é": 0.05, None: 2}
SMALL_BLOCK_SETTINGS = MixSettings(
    volume=1.5, max_epochs=2, block_words=16, shard_blocks=10
)


def test_capped_source_shortfall_is_redistributed_by_weight():
    assert compute_capped_targets([10, 100, 890, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        1280,
        0,
    ]
    assert compute_capped_targets([100, 1000, 900], [5, 2, 1], 1.0, 2) == [
        200,
        1200,
        600,
    ]
    assert compute_capped_targets([10, 10], [1, 0], 5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_produces_valid_permutation(size):
    orders = [
        permuted(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 99)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert size < 64 or orders[0] != orders[1] != sorted(orders[1])


def test_usage_blocks_and_documents_are_consistent(odd_documents, odd_rows):
    mix = MixPlan.plan(odd_documents, WEIGHTS, SMALL_BLOCK_SETTINGS)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    documents_df = mix.documents()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in set(odd_rows)
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source in WEIGHTS:
        source_usage = [row for row in usage if row.source == source]
        block_lengths = [len(block.words) for block in blocks if block.source == source]
        assert (
            sum(row.taken for row in source_usage)
            == sum(block_lengths)
            == round(source_usage[0].target)
        )
        assert sum(row.size for row in source_usage) == source_usage[0].source_size
        assert (
            max(block_lengths) == 16
            and sum(length < 16 for length in block_lengths) <= 2
        )

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert documents_df.columns == odd_documents.columns
    word_counts = Counter(
        word for row in documents_df.collect() for word in words(row.text)
    )
    assert word_counts == Counter(word for block in blocks for word in block.words)

    repartitioned_mix = MixPlan.plan(
        odd_documents.repartition(5), WEIGHTS, SMALL_BLOCK_SETTINGS
    )
    assert Counter(to_tuples(repartitioned_mix.usage())) == Counter(map(tuple, usage))


def test_usage_report_meets_targets_on_sample_corpus(spark, corpus_dir):
    usage = queries.source_mix_usage(spark, corpus_dir).toPandas()
    sources = usage.groupby("source").agg(
        words=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 2 * sources.words
    ]
    assert sources.target.sum() == pytest.approx(1.5 * sources.words.sum())
    assert (
        sources.target <= 2 * sources.words
    ).all() and target_per_weight.max() == pytest.approx(target_per_weight.min())
    assert (abs(sources.taken - sources.target) <= 0.5).all() and (
        usage.taken <= 2 * usage["size"]
    ).all()


def test_empty_input_returns_empty_mix(no_documents):
    mix = MixPlan.plan(no_documents, WEIGHTS)
    assert (
        mix.usage().collect()
        == mix.blocks().collect()
        == mix.documents().collect()
        == []
    )
