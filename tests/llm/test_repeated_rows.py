"""Tests that heavily duplicated rows are deduplicated before they can cause partition skew."""

import random
import re
from collections import Counter

import pytest

from scoreframe.llm.mixing import MixPlan
from scoreframe.llm.parts import PartitionedCorpus
from scoreframe.llm.simhash import drop_near_duplicates
from scoreframe.llm.substring_dedup import remove_repeated_windows
from scoreframe.llm.suffix_dedup import remove_repeated_bytes
from scoreframe.runtime import session_settings
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    find_duplicate_positions,
    generate_text,
    words,
)
from tests.support import get_physical_plan, to_tuples

STORY, OTHER = (generate_text(random.Random(seed), 40) for seed in (1, 2))
ROWS = [
    (1, OTHER, "web"),
    *((5, STORY, f"mirror {i}") for i in range(200)),
    *[(None, OTHER, None)] * 200,
]


@pytest.fixture(scope="module")
def flooded(spark):
    return spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).coalesce(2)


def test_partitioning_deduplicates_rows(flooded):
    assert (
        PartitionedCorpus.deal(
            flooded, "doc_id", "text", part_bytes=20_000
        ).rows.count()
        == 3
    )


@pytest.mark.parametrize(
    "remove, length, items",
    [
        (remove_repeated_windows, 13, lambda text: tuple(words(text))),
        (remove_repeated_bytes, 50, str.encode),
    ],
    ids=["words", "bytes"],
)
def test_returns_result_for_every_duplicate_row(flooded, remove, length, items):
    duplicate_positions = find_duplicate_positions(
        [(doc_id, items(text)) for doc_id, text, _ in ROWS], length
    )
    result_df = remove(flooded, length, part_bytes=20_000).select(
        "doc_id", "source", "n_removed"
    )
    assert Counter(to_tuples(result_df)) == Counter(
        (doc_id, source, len(positions))
        for (doc_id, _, source), positions in zip(ROWS, duplicate_positions)
    )


@pytest.mark.parametrize(
    "job",
    [drop_near_duplicates, lambda df: MixPlan.plan(df, {"web": 1}).documents()],
    ids=["simhash", "mixing"],
)
def test_texts_are_partially_aggregated_before_shuffle(spark, flooded, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            r"Exchange.*\n.*partial_first\(text", get_physical_plan(job(flooded))
        )
