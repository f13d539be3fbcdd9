"""Tests for word- and byte-level substring deduplication and the underlying count-min sketch and BWT index."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreframe.llm import queries
from scoreframe.llm.arrays import splitmix64
from scoreframe.llm.collection_bwt import PADDING, build_transform
from scoreframe.llm.count_min import CountMinSketch
from scoreframe.llm.substring_dedup import remove_repeated_windows
from scoreframe.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import DOCUMENT_SCHEMA, find_duplicate_positions, words
from tests.support import assert_same_rows, to_tuples, run_sql


def get_removed_spans(row):
    return tuple(map(tuple, row.removed))


def cut(sequences, window_size):
    """Yield each sequence's expected dedup result: ID, length, removed count, removed spans and retained tokens."""
    for (doc_id, tokens), removed_positions in zip(
        sequences, find_duplicate_positions(sequences, window_size)
    ):
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        retained = tuple(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), tuple(
            zip(starts, ends)
        ), retained


@pytest.mark.parametrize(
    "window, sketch",
    [(13, CountMinSketch()), (2, CountMinSketch(depth=1, counters_per_key=0.05))],
    ids=["roomy", "flooded"],
)
def test_window_dedup_matches_brute_force_regardless_of_sketch_size(
    odd_documents, odd_rows, window, sketch
):
    result = remove_repeated_windows(
        odd_documents, window, sketch=sketch, part_bytes=20_000
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            get_removed_spans(r),
            tuple(words(r.kept_text)),
        )
        for r in result
    ]
    assert Counter(actual) == Counter(
        cut([(doc_id, tuple(words(text))) for doc_id, text, _ in odd_rows], window)
    )
    assert {row.kept_text for row in result if not row.n_removed} <= {
        text or "" for _, text, _ in odd_rows
    }
    assert {(row["a.b"], row.part) for row in result} == {("x", "x")}


@pytest.mark.parametrize("length, hot", [(50, 20_000), (50, 3), (9, 40), (100, 5)])
def test_byte_dedup_matches_brute_force_with_or_without_hot_anchors(
    odd_documents, odd_rows, length, hot
):
    result = remove_repeated_bytes(
        odd_documents, length, hot_anchor_pieces=hot, part_bytes=30_000
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, get_removed_spans(r), tuple(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(
        cut([(doc_id, (text or "").encode()) for doc_id, text, _ in odd_rows], length)
    )


def test_finds_minimum_length_matches_in_different_contexts(spark):
    rng = random.Random(1)
    shared_substrings = [rng.randbytes(25).hex()[: 49 + i % 2] for i in range(40)]
    rows = [
        (
            doc_id,
            "".join(filler * 30 + substring for substring in shared_substrings),
            None,
        )
        for doc_id, filler in enumerate("XYZ")
    ]
    result_df = remove_repeated_bytes(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert sorted(to_tuples(result_df.select("doc_id", "n_removed"))) == [
        (0, 0),
        (1, 1000),
        (2, 1000),
    ]


def test_reports_match_reference_on_sample_corpus(spark, corpus_dir):
    texts = to_tuples(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    word_report = to_tuples(queries.repeated_words_report(spark, corpus_dir))
    assert_same_rows(word_report, run_sql(queries.REPEATED_WORDS_SQL, corpus_dir))
    assert sorted(word_report) == sorted(
        (
            doc_id,
            size,
            num_removed,
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, num_removed, _, retained in cut(
            [(doc_id, tuple(words(text))) for doc_id, text in texts], 13
        )
    )
    assert sorted(
        to_tuples(queries.repeated_bytes_report(spark, corpus_dir))
    ) == sorted(
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, num_removed, spans, retained in cut(
            [(doc_id, text.encode()) for doc_id, text in texts], 50
        )
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input_returns_no_rows(no_documents, remove):
    assert remove(no_documents).collect() == []


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab\0", max_size=9).map(str.encode), min_size=1, max_size=25),
    st.integers(1, 40),
)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    scratch_dir = tmp_path_factory.mktemp("steps")
    matrix = np.array(
        [list(string.rjust(9, bytes([PADDING]))) for string in strings], np.uint8
    )
    index = build_transform(matrix, str(scratch_dir), block_rows)
    suffixes = sorted(
        (string[start:], string_id, string[start - 1] if start else PADDING)
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    assert list(index.symbols) == [prev_symbol for *_, prev_symbol in suffixes]
    assert list(index.common) == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]
    assert not list(scratch_dir.iterdir())


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    sketch = CountMinSketch(ceiling=300)
    rng = np.random.default_rng(0)
    partitions = [
        splitmix64(np.append(rng.integers(1, 400_000, 20_000), np.zeros(200, int)))
        for _ in range(5)
    ]
    keys, entries = map(np.concatenate, zip(*map(sketch.sketch, partitions)))
    counts = Counter(np.concatenate(partitions).tolist())
    expected = np.array([min(counts[key], 300) for key in keys.tolist()])
    estimates = sketch.merge(entries)
    assert (estimates >= expected).all() and estimates.max() == 300
    assert (estimates[expected == 1] > 1).mean() < 0.01
