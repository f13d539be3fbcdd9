"""Remove word sequences that appear in an earlier document, using a count-min sketch as a prefilter.

The first pass builds a sketch of the windows in each partition and merges the sketches. The second pass groups
only the windows that the merged sketch estimates as repeated, to find the first document containing each. The
sketch never underestimates, so no duplicates are missed, and the second pass eliminates its false positives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from scoreframe.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from scoreframe.llm.count_min import CountMinSketch
from scoreframe.llm.parts import PARTITION_BYTES, CorpusPartition, PartitionedCorpus
from scoreframe.llm.text import (
    Spans,
    WordBoundaries,
    merge_windows_into_spans,
    find_words,
)

# Windows are identified by a 128-bit fingerprint. With 10^13 windows, the collision probability is about 10^-13.
_WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("id", "<i8")])
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


class _CandidateWindows(NamedTuple):
    """A partition's candidate duplicate windows: their start word index, document id and index into ``distinct``."""

    starts: np.ndarray
    ids: np.ndarray
    group: np.ndarray
    distinct: np.ndarray


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 13,
    *,
    key: str = "doc_id",
    text: str = "text",
    sketch: CountMinSketch = CountMinSketch(),
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Returns one row per input row. The text column is replaced by ``n_words``, ``n_removed``, the ``removed``
    word spans (zero-based, end-exclusive) and ``kept_text``. These overwrite columns of the same name, and other
    columns pass through. Each span is removed with its trailing whitespace; all other bytes are preserved.

    Words are compared without normalization, and windows are matched against the original input, not the
    deduplicated output. Null text is treated as empty. Duplicates within a document or among rows with the
    same id are kept, and null ids sort last.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}.")

    def find_candidates(partition: CorpusPartition) -> _CandidateWindows:
        starts, ids, high, low = _fingerprint_windows(partition, window)
        is_candidate = sketch.estimates(high, partition.replies[0]) > 1
        records = np.empty(np.count_nonzero(is_candidate), _WINDOW_DTYPE)
        records["high"], records["low"], records["id"] = (
            high[is_candidate],
            low[is_candidate],
            ids[is_candidate],
        )
        return _CandidateWindows(
            starts[is_candidate], ids[is_candidate], *_group_by_fingerprint(records)
        )

    def build_lookup_requests(
        partition: CorpusPartition,
    ) -> tuple[np.ndarray, np.ndarray]:
        distinct = find_candidates(partition).distinct
        return distinct["high"], distinct

    def deduplicate_partition(partition: CorpusPartition) -> list:
        candidates = find_candidates(partition)
        words = find_words(partition.texts)
        is_duplicate = partition.replies[1].view(bool)[candidates.group] | (
            candidates.distinct["id"][candidates.group] < candidates.ids
        )
        removed_spans = merge_windows_into_spans(
            candidates.starts[is_duplicate], window, words.offsets
        )
        kept_text = (
            _to_byte_spans(removed_spans, words).cut_from(words.data).cast(pa.string())
        )
        return [
            np.diff(words.offsets),
            removed_spans.lengths(),
            removed_spans.by_text(),
            kept_text,
        ]

    corpus = sketch.count(
        PartitionedCorpus.deal(documents, key, text, part_bytes),
        lambda partition: _fingerprint_windows(partition, window)[2],
    )
    return corpus.ask(
        build_lookup_requests, _has_earlier_duplicate, _WINDOW_DTYPE
    ).finish(deduplicate_partition, _RESULT_SCHEMA)


def _fingerprint_windows(
    partition: CorpusPartition, window: int
) -> tuple[np.ndarray, ...]:
    """Return each window's start word index, document id, and the high and low halves of its fingerprint."""
    digests = [
        b"".join(map(xxhash.xxh3_128_digest, text.as_py().split()))
        for text in partition.texts.cast(pa.binary())
    ]
    word_counts = np.array([len(digest) // 16 for digest in digests])
    window_counts = np.maximum(word_counts - window + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)
    halves = (
        np.frombuffer(b"".join([*digests, bytes(16 * window)]), np.uint64)
        .reshape(-1, 2)
        .T
    )
    weights = splitmix64(np.arange(1, window + 1)) | 1
    high, low = (splitmix64(np.correlate(half, weights)[starts]) for half in halves)
    return starts, np.repeat(partition.ids, window_counts), high, low


def _group_by_fingerprint(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's group index, and the sorted distinct fingerprints with their smallest document id."""
    order = np.lexsort((windows["low"], windows["high"]))
    sorted_windows = windows[order]
    is_group_start = run_start_mask(sorted_windows["high"]) | run_start_mask(
        sorted_windows["low"]
    )
    distinct = sorted_windows[is_group_start]
    distinct["id"] = np.minimum.reduceat(
        sorted_windows["id"], np.flatnonzero(is_group_start)
    )
    group_idx = np.empty(len(windows), np.int64)
    group_idx[order] = np.cumsum(is_group_start) - 1
    return group_idx, distinct


def _has_earlier_duplicate(windows: np.ndarray) -> np.ndarray:
    group_idx, distinct = _group_by_fingerprint(windows)
    return distinct["id"][group_idx] < windows["id"]


def _to_byte_spans(word_spans: Spans, words: WordBoundaries) -> Spans:
    """Convert word spans to byte spans that extend to the next word or the end of the text."""
    text_ends = words.text_offsets[
        np.searchsorted(words.offsets, word_spans.starts, "right")
    ]
    next_word_starts = np.append(words.starts, len(words.data))[word_spans.ends]
    return Spans(
        words.starts[word_spans.starts],
        np.minimum(next_word_starts, text_ends),
        words.text_offsets,
    )
