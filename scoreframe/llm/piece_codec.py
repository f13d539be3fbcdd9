"""Encode text to SentencePiece token ids and decode it, using the ``tokenizers`` library.

No piece spans a word and the spaces after it, so each batch is split at those boundaries. Words missing from
the task's cache are tokenized on multiple threads, and the ids are reassembled in order. Parity with the
SentencePiece library is verified the same way for all input, by comparing each normalized text and each word's ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    release_buffers,
    iter_bounded_slices,
)
from scoreframe.llm.piece_model import (
    CONTROL,
    WORD_BOUNDARY_MARKER,
    UNKNOWN,
    PieceModel,
)
from scoreframe.llm.text import column, slice_text_batches, sanitize_text

_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 20
_WORDS_PER_BATCH = 1 << 11
_MAX_CACHED_WORDS = 500_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    *,
    verify: bool = True,
    threads: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``token_ids`` and ``n_tokens`` for every row, without a shuffle.

    With ``verify``, ``parity`` reports whether the SentencePiece library produces the same ids, and ``round_trip``
    whether they decode to the input text. The round trip fails if normalization changes the text or it contains a
    literal word boundary marker. Null and empty texts produce no tokens, and control piece names are encoded as
    plain text. Document ids may be null or non-unique, and other columns are ignored.
    """
    codec = _Codec(model, threads)
    texts = documents.select(column(key).alias("id"), sanitize_text(text).alias("text"))

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, parity = codec.encode(batch["text"], verify)
        release_buffers()
        encoded = {
            "id": batch["id"],
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
        }
        checks = (
            {"parity": parity, "round_trip": pc.equal(codec.decode(ids), batch["text"])}
            if verify
            else {}
        )
        return pa.record_batch(encoded | checks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(encode_slice, slice_text_batches(batches, "text", _SLICE_BYTES))

    ddl = f"{texts.select('id').schema.toDDL()}, token_ids array<int>, n_tokens long"
    return texts.mapInArrow(
        encode_batches, ddl + verify * ", parity boolean, round_trip boolean"
    ).withColumnRenamed("id", key)


def decode_ids(
    encoded: DataFrame,
    model: PieceModel,
    *,
    threads: int = 2,
    key: str = "doc_id",
    ids: str = "token_ids",
) -> DataFrame:
    """Return ``key`` and the decoded ``text`` for every row.

    Null lists are treated as empty and control pieces are skipped. Null or out-of-vocabulary ids map to the
    unknown piece, and a run of byte pieces that isn't valid UTF-8 decodes to one U+FFFD per piece.
    """
    codec = _Codec(model, threads)
    id_lists = encoded.select(column(key).alias("id"), column(ids).alias("ids"))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                flatten_lists(batch["ids"])[1], _SLICE_IDS
            ):
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "text": codec.decode(batch["ids"][row_slice]),
                    }
                )

    return id_lists.mapInArrow(
        decode_batches, f"{id_lists.select('id').schema.toDDL()}, text string"
    ).withColumnRenamed("id", key)


class _SplitSequences(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` values, their indices (``which``) and per-sequence word ``offsets``."""

    distinct: pa.Array
    which: pa.Array
    offsets: np.ndarray

    @classmethod
    def at(
        cls, is_word_start: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> _SplitSequences:
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(values, word_offsets).dictionary_encode()
        return cls(
            words.dictionary, words.indices, np.searchsorted(word_offsets, offsets)
        )


class _WordCache:
    """Bounded per-task cache of results by word. It never evicts, since frequent words tend to appear early."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def results(
        self, distinct_words: pa.Array, compute_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        # Build the lookup hash table from the batch so its size doesn't grow with the cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        results = pa.concat_arrays(
            [self._results, compute_fn(distinct_words.take(misses))]
        )
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._results = (
                pa.concat_arrays([self._words, distinct_words.take(misses)]),
                results,
            )
        return results.take(cache_indices)


class _Codec:
    """Per-task encoder and decoder for a model. Library objects are created lazily on the executor."""

    def __init__(self, model: PieceModel, threads: int) -> None:
        self._threads = threads
        self._prefix = model.dummy_prefix
        self._description = model.tokenizer().to_str()
        self._normalizer = model.normalizer()
        self._model_files = model.serialized, model.without_normalizing()
        self._opens_word = np.array(
            [piece.text.startswith(WORD_BOUNDARY_MARKER) for piece in model.pieces]
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.uint8)
        self._encoded = _WordCache(
            pa.struct({"ids": _TOKEN_IDS_TYPE, "wrong": pa.bool_()})
        )
        self._decoded = _WordCache(pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        return Tokenizer.from_str(self._description)

    @cached_property
    def _originals(self) -> list[SentencePieceProcessor]:
        return [
            SentencePieceProcessor(model_proto=serialized)
            for serialized in self._model_files
        ]

    def encode(
        self, texts: pa.Array, verify: bool
    ) -> tuple[pa.Array, np.ndarray | None]:
        """Return each text's token ids and, if ``verify`` is set, whether they match the SentencePiece library."""
        normalized = self._normalize(texts)
        data, offsets = flatten_bytes(normalized)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= ~is_word_start[:-1]
        split = _SplitSequences.at(is_word_start, data, offsets)
        piece_ids, is_mismatch = self._encoded.results(
            split.distinct, lambda words: self._encode_words(words, verify)
        ).flatten()
        ids, word_offsets = flatten_lists(piece_ids.take(split.which))
        encoded = to_list_array(ids, word_offsets[split.offsets])
        if not verify:
            return encoded, None

        ids_match = (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(is_mismatch.take(split.which)), split.offsets
                )
            )
            == 0
        )
        reference_texts = (
            self._originals[0]
            .normalize(text.as_py())
            .replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts
        )
        return encoded, ids_match & [
            expected == actual.as_py()
            for expected, actual in zip(reference_texts, normalized)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._kinds))
        ids = np.where(in_vocab, ids, int(np.argmax(self._kinds == UNKNOWN))).astype(
            np.int32, copy=False
        )
        control_indices = np.flatnonzero(self._kinds[ids] == CONTROL)
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)

        is_word_start = self._opens_word[ids]
        split = _SplitSequences.at(is_word_start, ids, offsets)
        data, word_offsets = flatten_bytes(
            self._decoded.results(split.distinct, self._decode_words).take(split.which)
        )
        texts = to_binary_array(data, word_offsets[split.offsets])
        has_dummy_prefix = np.append(is_word_start, False)[offsets[:-1]] & self._prefix
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        ).cast(pa.string())

    def _normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalizer and dummy prefix, and replace word boundary markers with spaces."""
        if self._normalizer is not None:
            texts = pa.array(
                [self._normalizer.normalize_str(text.as_py()) for text in texts],
                texts.type,
            )
        if self._prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")

    def _encode_words(self, words: pa.Array, verify: bool) -> pa.Array:
        def encode_batch(batch: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        words = words.cast(pa.string())
        ids = _convert_in_batches(words, encode_batch, _TOKEN_IDS_TYPE)
        expected = (
            _convert_in_batches(
                words,
                partial(self._originals[1].encode, num_threads=1),
                _TOKEN_IDS_TYPE,
            )
            if verify
            else ids
        )
        is_mismatch = pc.not_equal(
            to_binary_array(*flatten_lists(ids)),
            to_binary_array(*flatten_lists(expected)),
        )
        return pa.StructArray.from_arrays([ids, is_mismatch], ["ids", "wrong"])

    def _decode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        return _convert_in_batches(
            to_list_array(data.view(np.int32), offsets // 4),
            self._tokenizer.decode_batch,
            pa.string(),
        )


def _convert_in_batches(
    items: pa.Array, convert_fn: Callable[[list], list], result_type: pa.DataType
) -> pa.Array:
    """Apply ``convert_fn`` in batches to limit the number of Python objects in memory."""
    batches = (
        _to_python_list(items.slice(start, _WORDS_PER_BATCH))
        for start in range(0, len(items), _WORDS_PER_BATCH)
    )
    return pa.chunked_array(
        [pa.array(convert_fn(batch), result_type) for batch in batches], result_type
    ).combine_chunks()


def _to_python_list(items: pa.Array) -> list:
    """Convert strings or id lists like ``to_pylist``, but without creating an Arrow scalar per element."""
    if not pa.types.is_list(items.type):
        return items.to_numpy(zero_copy_only=False).tolist()
    ids, offsets = (values.tolist() for values in flatten_lists(items))
    return [ids[start:stop] for start, stop in pairwise(offsets)]
