"""Exact substring deduplication across documents, using suffix indexes over bounded collections.

Column-wise BWT construction takes one step per byte of the longest string, and a corpus doesn't fit in one
index. Documents are therefore split into short, overlapping pieces, and identical windows are co-located:

1. A window's anchor is its minimizer, the minimum hash of its substrings, so identical windows have the same
   anchor. Consecutive windows with the same anchor form a piece.
2. A piece whose anchor is unique in the corpus can't match anything. A count-min sketch filters these out.
3. The remaining pieces are shuffled into collections by anchor. To avoid skew, the windows of a hot anchor
   are partitioned individually by a hash of the full window.
4. Each collection deduplicates its pieces, as each partition did before the shuffle. It then builds the BWT and
   LCP array of the pieces that share an anchor with a different piece, and finds each window's first document.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from scoreframe.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)
from scoreframe.llm.collection_bwt import (
    MAX_LENGTH,
    PADDING,
    build_transform,
    min_label_per_window,
)
from scoreframe.llm.count_min import CountMinSketch
from scoreframe.llm.parts import PARTITION_BYTES, CorpusPartition, PartitionedCorpus
from scoreframe.llm.text import merge_windows_into_spans
from scoreframe.runtime import ensure_shared_dir

HOT_ANCHOR_THRESHOLD = 20_000

_MAX_WINDOWS = 32
_CHUNK_BYTES = 1 << 15
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a start byte offset, a window count and a shuffle key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


class _CandidateRuns(NamedTuple):
    """Candidate duplicate runs, their document ids and their indices in ``distinct``, which is sorted by ``keys``."""

    runs: _WindowRuns
    ids: np.ndarray
    group: np.ndarray
    keys: np.ndarray
    distinct: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 50,
    *,
    key: str = "doc_id",
    text: str = "text",
    hot_anchor_pieces: int = HOT_ANCHOR_THRESHOLD,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row, with the text column replaced by ``n_bytes``, ``n_removed``, the maximal
    ``removed`` spans (zero-based, end-exclusive) and the ``kept`` bytes. These overwrite columns of the same
    name; other columns pass through. ``kept`` is binary because a span may end inside a character.

    Matches never cross document boundaries and are computed on the original input. Null text is treated as
    empty. Duplicates within a document or among rows with the same id are kept, and null ids sort last. Tasks
    write their files under ``spark.checkpoint.dir``, which must be accessible to PyArrow.
    """
    if not 8 <= length <= MAX_LENGTH - _MAX_WINDOWS:
        raise ValueError(
            f"length must be between 8 and {MAX_LENGTH - _MAX_WINDOWS}, not {length}."
        )
    job = _SuffixDedupJob(
        length,
        CountMinSketch(ceiling=hot_anchor_pieces),
        ensure_shared_dir(documents.sparkSession),
    )
    corpus = job.sketch.count(
        PartitionedCorpus.deal(documents, key, text, part_bytes),
        lambda partition: job.runs(partition).keys,
    )
    return corpus.ask(job.collect, job.match, job.record).finish(
        job.cut, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixDedupJob:
    """Executor-side deduplication steps for a fixed window length."""

    length: int
    sketch: CountMinSketch
    folder: str

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.length // 16 * 8)

    @property
    def piece_windows(self) -> int:
        return min(self.length - self.anchor_bytes + 1, _MAX_WINDOWS)

    @property
    def width(self) -> int:
        return self.length + self.piece_windows - 1

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [("anchor", "<u4"), ("id", "<i8"), ("piece", np.uint8, self.width)]
        )

    def runs(self, partition: CorpusPartition) -> _WindowRuns:
        """Group a partition's windows into consecutive runs that share an anchor."""
        data, offsets = flatten_bytes(partition.texts)
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[start_limits] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        padded = sliding_uint64_view(
            np.concatenate(
                [np.zeros(1, np.uint8), data, np.zeros(self.length, np.uint8)]
            )
        )
        for start in range(0, len(data), _CHUNK_BYTES):
            stop = min(start + _CHUNK_BYTES, len(data))
            min_hashes = self._anchors(padded[start : stop + self.length - 7].copy())
            run_starts = np.flatnonzero(
                (min_hashes[1:] != min_hashes[:-1]) | is_boundary[start:stop]
            )
            starts.append(run_starts + start)
            anchors.append(min_hashes[run_starts + 1])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
        runs = _WindowRuns(
            starts[in_bounds],
            np.diff(starts, append=len(data))[in_bounds],
            splitmix64(anchors[in_bounds]),
        )
        return _split_long_runs(runs, np.full(len(runs.starts), self.piece_windows))[0]

    def pieces(self, partition: CorpusPartition) -> _CandidateRuns:
        """Materialize and deduplicate the runs whose anchor may occur more than once."""
        data, offsets = flatten_bytes(partition.texts)
        runs = self.runs(partition)
        estimates = self.sketch.estimates(runs.keys, partition.replies[0])
        is_hot = (estimates == self.sketch.ceiling)[estimates > 1]
        runs = _WindowRuns(*(values[estimates > 1] for values in runs))
        runs, parent_idx = _split_long_runs(
            runs, np.where(is_hot, 1, self.piece_windows)
        )
        runs.keys[is_hot[parent_idx]] = self._window_hashes(
            data, runs.starts[is_hot[parent_idx]]
        )

        padded = np.concatenate([np.zeros(self.width, np.uint8), data])
        piece_bytes = sliding_window_view(padded, self.width)[
            runs.starts + runs.windows + self.length - 1
        ]
        piece_bytes[
            np.arange(self.width) < (self.piece_windows - runs.windows)[:, None]
        ] = PADDING
        ids = partition.ids[np.searchsorted(offsets, runs.starts, "right") - 1]
        group_ids, first_idx = _factorize_rows(piece_bytes)
        order = np.argsort(runs.keys[first_idx], kind="stable")
        first_idx = first_idx[order]
        distinct = np.empty(len(order), self.record)
        distinct["anchor"], distinct["id"], distinct["piece"] = (
            runs.keys[first_idx],
            ids[first_idx],
            piece_bytes[first_idx],
        )
        return _CandidateRuns(
            runs, ids, np.argsort(order)[group_ids], runs.keys[first_idx], distinct
        )

    def collect(self, partition: CorpusPartition) -> tuple[np.ndarray, np.ndarray]:
        """Return the shuffle keys and distinct piece records of a partition."""
        pieces = self.pieces(partition)
        return pieces.keys, pieces.distinct

    def match(self, pieces: np.ndarray) -> np.ndarray:
        """Index a collection. Bit ``j`` of a piece's mask is set if an earlier document has its ``j``-th last window."""
        group_ids, first_idx = _factorize_rows(pieces["piece"])
        doc_ranks = np.unique(pieces["id"], return_inverse=True)[1].astype(np.int32)
        labels = doc_ranks[first_idx]
        np.minimum.at(labels, group_ids, doc_ranks)
        _, anchor_idx, anchor_counts = np.unique(
            pieces["anchor"][first_idx], return_inverse=True, return_counts=True
        )
        shares_anchor = anchor_counts[anchor_idx] > 1

        index = build_transform(pieces["piece"][first_idx[shares_anchor]], self.folder)
        min_ranks = np.repeat(labels[:, None], self.piece_windows, axis=1)
        min_ranks[shares_anchor] = min_label_per_window(
            index, labels[shares_anchor], self.width, self.length
        )
        is_duplicate = np.zeros((len(pieces), _MAX_WINDOWS), bool)
        is_duplicate[:, : self.piece_windows] = (
            min_ranks[group_ids] < doc_ranks[:, None]
        )
        return np.packbits(is_duplicate, axis=1, bitorder="little").view("<u4").ravel()

    def cut(self, partition: CorpusPartition) -> list:
        """Remove the windows that occur in an earlier document in any partition."""
        data, offsets = flatten_bytes(partition.texts)
        pieces = self.pieces(partition)
        duplicate_bits = partition.replies[1].view("<u4")[pieces.group]
        duplicate_bits[pieces.distinct["id"][pieces.group] < pieces.ids] = 0xFFFFFFFF
        last_starts = pieces.runs.starts + pieces.runs.windows - 1
        is_duplicate = np.zeros(len(data), bool)
        for bit in range(self.piece_windows):
            is_duplicate[
                last_starts[
                    (duplicate_bits >> bit & 1 == 1) & (bit < pieces.runs.windows)
                ]
                - bit
            ] = True
        # Inside a run of duplicate windows, one window every ``length`` bytes is enough to cover the span.
        is_redundant = np.zeros(len(data), bool)
        is_redundant[1:-1] = is_duplicate[:-2] & is_duplicate[2:]
        is_redundant[:: self.length] = False
        removed = merge_windows_into_spans(
            np.flatnonzero(is_duplicate & ~is_redundant), self.length, offsets
        )
        return [
            np.diff(offsets),
            removed.lengths(),
            removed.by_text(),
            removed.cut_from(data),
        ]

    def _anchors(self, blocks: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, given the 8-byte block at every byte offset."""
        hashes = splitmix64(blocks)
        count = len(blocks) - self.anchor_bytes + 8
        min_hashes = hashes[:count].copy()
        for shift in range(8, self.anchor_bytes, 8):
            min_hashes *= 0x9E3779B97F4A7C15
            min_hashes += hashes[shift : shift + count]
        num_covered = 1
        num_candidates = self.length - self.anchor_bytes + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered += step
        return min_hashes

    def _window_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        blocks = sliding_uint64_view(data)
        hashes = np.zeros(len(starts), np.uint64)
        for shift in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = splitmix64(hashes + blocks[starts + shift])
        return hashes


def _split_long_runs(
    runs: _WindowRuns, limits: np.ndarray
) -> tuple[_WindowRuns, np.ndarray]:
    """Split runs that exceed their window limit. Return the new runs and each one's parent run index."""
    counts = -(-runs.windows // limits)
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    offsets = (
        concat_ranges(np.zeros(len(counts), np.int64), counts) * limits[parent_idx]
    )
    windows = np.minimum(runs.windows[parent_idx] - offsets, limits[parent_idx])
    return (
        _WindowRuns(runs.starts[parent_idx] + offsets, windows, runs.keys[parent_idx]),
        parent_idx,
    )


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix's rows in order of appearance. Return group ids and each group's first index."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, buffer]
    )
    group_ids = rows.dictionary_encode().indices.to_numpy()
    return group_ids, np.flatnonzero(run_start_mask(np.maximum.accumulate(group_ids)))
