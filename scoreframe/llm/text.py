"""Sanitization, tokenization and span helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from scoreframe.functions.sql_text import quoted
from scoreframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    release_buffers,
    iter_bounded_slices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def column(name: str) -> Column:
    """Return the column called ``name``, quoted so that it may contain special characters."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize a text column into an array of words."""
    return regexp_extract_all(text, lit(pattern), 0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], name: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that column ``name`` holds at most ``max_bytes`` bytes, or a single oversized value."""
    for batch in batches:
        for row_slice in iter_bounded_slices(flatten_bytes(batch[name])[1], max_bytes):
            yield batch[row_slice]
            release_buffers()


class WordBoundaries(NamedTuple):
    """Byte offsets of the words in a buffer of concatenated texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        with_separators = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))


def find_words(
    texts: pa.Array, is_word_byte: np.ndarray = _IS_WORD_BYTE
) -> WordBoundaries:
    """Find word boundaries. ``is_word_byte`` is a 256-entry lookup table marking the bytes that belong to words."""
    data, text_offsets = flatten_bytes(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBoundaries(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


class Spans(NamedTuple):
    """Sorted, non-overlapping spans over concatenated texts, measured in words or bytes."""

    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.diff(
            lengths_to_offsets(self.ends - self.starts)[
                np.searchsorted(self.starts, self.text_offsets)
            ]
        )

    def by_text(self) -> pa.Array:
        """Return each text's spans as a list of ``start, end``, relative to the start of that text."""
        span_offsets = np.searchsorted(self.starts, self.text_offsets)
        text_starts = np.repeat(self.text_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each text with these byte spans removed."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return to_binary_array(
            data[keep_mask],
            lengths_to_offsets(np.diff(self.text_offsets) - self.lengths()),
        )


def merge_windows_into_spans(
    starts: np.ndarray, length: int, text_offsets: np.ndarray
) -> Spans:
    """Merge fixed-length windows, given by ascending ``starts``, into maximal spans within each text."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > length
    is_boundary[np.searchsorted(starts, text_offsets)] = True
    return Spans(
        starts[is_boundary[:-1]], starts[is_boundary[1:]] + length, text_offsets
    )
