"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). Step ``j`` inserts the suffix of length ``j`` of every string, adding one symbol to the
BWT and one value to the LCP array. Each step reads the previous step's file and writes its own, both
sequentially, holding one block in memory at a time.

Strings are the rows of a byte matrix, right-aligned and left-padded with ``PADDING``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from scoreframe.llm.arrays import lengths_to_offsets

PADDING = 0xFF
"""A byte that never occurs in UTF-8. In the BWT it is the sentinel that precedes the start of a string."""

MAX_LENGTH = 254
BLOCK_ROWS = 1 << 16

_ALPHABET = np.arange(256, dtype=np.uint8)


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol of each suffix in sorted order, and its LCP length with the previous suffix.

    Empty suffixes sort first, and equal suffixes are ordered by string index.
    """

    symbols: np.ndarray
    common: np.ndarray


class _LcpEntries(NamedTuple):
    """LCP values for a subset of the next step's rows, with the first symbol of each row's suffix."""

    first: np.ndarray
    rows: np.ndarray
    common: np.ndarray


def build_transform(
    strings: np.ndarray, folder: str, block_rows: int = BLOCK_ROWS
) -> BurrowsWheelerTransform:
    """Build the BWT and LCP array, using a temporary directory under ``folder`` that is deleted afterwards."""
    num_strings, width = strings.shape
    if width > MAX_LENGTH:
        raise ValueError(f"Strings may be at most {MAX_LENGTH} bytes long.")
    columns = np.vstack([strings.T[::-1], np.full(num_strings, PADDING, np.uint8)])
    active = np.arange(num_strings)
    num_rows = 0
    frequencies = np.zeros(256, np.int64)
    inserts = _LcpEntries(
        np.zeros(num_strings, np.uint8),
        np.arange(num_strings),
        np.zeros(num_strings, np.uint8),
    )
    updates = _LcpEntries(*(values[:0] for values in inserts))

    with _open_step_files(folder) as files:
        for column in columns:
            if not len(active):
                break
            symbols = column[active]
            num_rows += len(active)
            frequencies += np.bincount(symbols, minlength=256)
            scanner = _StepScanner(num_strings + lengths_to_offsets(frequencies)[:-1])
            with files.rewrite() as (reader, writer):
                for block, insert_positions in _merge_blocks(
                    reader, num_rows, symbols, inserts, updates, block_rows
                ):
                    writer.write(block)
                    scanner.take(block, insert_positions)
            active = active[_argsort_symbols(symbols)]
            inserts, updates = _sort_entries_by_row(
                scanner.inserted
            ), _sort_entries_by_row(scanner.mended)
        return BurrowsWheelerTransform(*files.read().reshape(-1, 2).T.copy())


def min_label_per_window(
    bwt: BurrowsWheelerTransform, labels: np.ndarray, width: int, length: int
) -> np.ndarray:
    """Return, for each window of ``length`` bytes, the minimum label among the strings that contain it.

    Entry ``[i, j]`` is for the window of string ``i`` that ends ``j`` bytes before the end of the string.
    If the string is too short to have that window, the entry is the string's own label.
    """
    num_strings = len(labels)
    num_rows = len(bwt.symbols)
    lf_mapping = np.empty(num_rows, np.min_scalar_type(num_rows + num_strings))
    lf_mapping[np.argsort(bwt.symbols, kind="stable")] = np.arange(
        num_strings, num_rows + num_strings, dtype=lf_mapping.dtype
    )
    # Suffixes that start with the same window form a contiguous interval with LCP >= the window length.
    interval_ids = np.cumsum(bwt.common < length, dtype=lf_mapping.dtype)

    min_labels = np.full(num_rows + 1, np.iinfo(labels.dtype).max)
    string_ids = np.arange(num_strings)
    rows = np.arange(num_strings)
    windows = []
    for suffix_length in range(1, width + 1):
        is_active = bwt.symbols[rows] != PADDING
        string_ids = string_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        if suffix_length >= length:
            np.minimum.at(min_labels, interval_ids[rows], labels[string_ids])
            windows.append((string_ids, interval_ids[rows]))

    result = np.repeat(labels[:, None], len(windows), axis=1)
    for offset, (string_ids, intervals) in enumerate(windows):
        result[string_ids, offset] = min_labels[intervals]
    return result


class _StepFiles:
    """Manages the latest step's file, which stores two bytes per row: the BWT symbol and the LCP value."""

    def __init__(self, file_system: fs.FileSystem, folder: str) -> None:
        self._file_system = file_system
        self._folder = folder
        self._step = 0
        file_system.open_output_stream(f"{folder}/0").close()

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        input_path, output_path = (
            f"{self._folder}/{self._step + offset}" for offset in (0, 1)
        )
        with self._file_system.open_input_stream(
            input_path
        ) as reader, self._file_system.open_output_stream(output_path) as writer:
            yield reader, writer
        self._file_system.delete_file(input_path)
        self._step += 1

    def read(self) -> np.ndarray:
        with self._file_system.open_input_stream(
            f"{self._folder}/{self._step}"
        ) as reader:
            return np.frombuffer(reader.read(), np.uint8)


@contextmanager
def _open_step_files(folder: str) -> Iterator[_StepFiles]:
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    temp_dir = f"{path}/bwt-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        yield _StepFiles(file_system, temp_dir)
    finally:
        file_system.delete_dir(temp_dir)


def _merge_blocks(
    reader: pa.NativeFile,
    num_rows: int,
    symbols: np.ndarray,
    inserts: _LcpEntries,
    updates: _LcpEntries,
    block_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply inserts and LCP updates to the previous step's rows, yielding each block and its insert positions."""
    for start in range(0, num_rows, block_rows):
        stop = min(start + block_rows, num_rows)
        insert_slice, update_slice = (
            slice(*entries.rows.searchsorted((start, stop)))
            for entries in (inserts, updates)
        )
        insert_positions = inserts.rows[insert_slice] - start
        is_existing = np.ones(stop - start, bool)
        is_existing[insert_positions] = False
        rows = np.empty(stop - start, np.uint16)
        rows[is_existing] = np.frombuffer(
            reader.read(2 * (stop - start - len(insert_positions))), np.uint16
        )
        block = rows.view(np.uint8)
        block[0::2][insert_positions] = symbols[insert_slice]
        block[1::2][insert_positions] = inserts.common[insert_slice]
        block[1::2][updates.rows[update_slice] - start] = updates.common[update_slice]
        yield block, insert_positions


class _StepScanner:
    """Scans a step's blocks in order to compute the next step's inserts and LCP updates.

    By the LF mapping, prepending symbol ``c`` to a suffix gives the row whose rank among the suffixes starting
    with ``c`` equals the rank of this ``c`` in the BWT. Its LCP is one more than the minimum LCP since the
    previous ``c``. The same rule applies to the following row, which corresponds to the next ``c``.
    """

    def __init__(self, first_rows: np.ndarray) -> None:
        self.inserted: list[_LcpEntries] = []
        self.mended: list[_LcpEntries] = []
        self._first_rows = first_rows
        # State carried across blocks: the last row of each symbol, with the minimum LCP since the prior such row.
        self._symbols = self._common = np.zeros(0, np.uint8)

    def take(self, block: np.ndarray, insert_positions: np.ndarray) -> None:
        num_carried = len(self._symbols)
        symbols = np.concatenate([self._symbols, block[0::2]])
        lcp = np.concatenate([self._common, block[1::2], _ALPHABET[-1:]])
        tracked_rows = np.concatenate(
            [np.arange(num_carried), insert_positions + num_carried]
        )
        tracked_symbols = symbols[tracked_rows]

        order = symbols.argsort(kind="stable")
        bucket_offsets = np.append(
            symbols.searchsorted(_ALPHABET, sorter=order), len(symbols)
        )
        is_tracked = np.zeros(len(symbols), bool)
        is_tracked[tracked_rows] = True
        sorted_pos = np.empty(len(tracked_rows), np.int64)
        sorted_pos[tracked_symbols.argsort(kind="stable")] = is_tracked.take(
            order, mode="clip"
        ).nonzero()[0]

        counts = bucket_offsets[1:] - bucket_offsets[:-1]
        rank = sorted_pos - bucket_offsets.take(tracked_symbols)
        rows = self._first_rows.take(tracked_symbols) + rank
        has_previous = rank > 0
        has_next = rank + 1 < counts.take(tracked_symbols)
        # Reverse the rows so that the unused reduceat range between one row's two ranges and the next's is empty.
        boundaries = (
            np.column_stack(
                [
                    order[sorted_pos - has_previous],
                    tracked_rows,
                    order[sorted_pos + has_next],
                ]
            )[::-1]
            + 1
        )
        new_lcp = np.minimum.reduceat(lcp, boundaries.ravel()).reshape(-1, 3)[::-1] + 1
        self.inserted.append(
            _LcpEntries(
                tracked_symbols[num_carried:],
                rows[num_carried:],
                (new_lcp[:, 0] * has_previous)[num_carried:],
            )
        )
        self.mended.append(
            _LcpEntries(
                tracked_symbols[has_next], rows[has_next] + 1, new_lcp[:, 1][has_next]
            )
        )

        last_rows = np.sort(order[bucket_offsets[1:][counts > 0] - 1])
        self._symbols, self._common = symbols[last_rows], np.minimum.reduceat(
            lcp, np.append(0, last_rows[:-1] + 1)
        )
        self._first_rows += np.maximum(counts - 1, 0)


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the symbols, excluding padding."""
    return symbols.argsort(kind="stable")[: np.count_nonzero(symbols != PADDING)]


def _sort_entries_by_row(block_entries: list[_LcpEntries]) -> _LcpEntries:
    entries = _LcpEntries(*map(np.concatenate, zip(*block_entries)))
    order = _argsort_symbols(entries.first)
    return _LcpEntries(*(values[order] for values in entries))
