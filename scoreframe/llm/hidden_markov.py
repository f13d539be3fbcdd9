"""A hidden Markov language model with Baum-Welch training on the full corpus and exact scoring.

Uses the scaled recursions of Rabiner, "A Tutorial on Hidden Markov Models" (1989). A text is tokenized into
ASCII-lowercased words followed by one end token. Each state emits a *symbol*: the end token, a frequent word
or a class of rare words grouped by suffix. Word probabilities within a class use add-one smoothing, with one
count reserved for out-of-vocabulary words. The matrices therefore have a fixed size and can be broadcast,
while the rare-word counts, which grow with the corpus, stay in a table and are joined.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from scoreframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
    iter_bounded_slices,
)
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column, find_words, slice_text_batches, sanitize_text

log = logging.getLogger(__name__)

_END_SYMBOL = 0
_NUM_RARE_WORD_CLASSES = 255
_SUFFIX_BYTES = 3
_MAX_CANDIDATE_WORDS = 1 << 22

_SLICE_BYTES = 8 << 20
_TRAINING_TOKENS_PER_BATCH = 1 << 18
_COUNTS_PER_ROW = 1 << 15
_ENCODED_SCHEMA = "id long, training boolean, symbols binary, rare binary"


@dataclass(frozen=True)
class MarkovSettings:
    """Model and training hyperparameters.

    Attributes:
        states: The number of hidden states.
        iterations: The number of Baum-Welch passes, each over all training tokens.
        frequent_words: The maximum number of words that get a dedicated symbol.
        min_count: The minimum number of occurrences for a word to get a dedicated symbol.
        segment_tokens: The maximum training sequence length. Longer texts are split into independent segments,
            which bounds memory without dropping tokens. Scoring always runs over the whole text.
        smoothing: The fraction of each distribution's probability mass that is spread over all outcomes.
    """

    states: int = 8
    iterations: int = 5
    frequent_words: int = 65_000
    min_count: int = 3
    segment_tokens: int = 256
    smoothing: float = 0.002
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.frequent_words < (1 << 16) - _NUM_RARE_WORD_CLASSES:
            raise ValueError(
                f"frequent_words must be below {(1 << 16) - _NUM_RARE_WORD_CLASSES}, not {self.frequent_words}."
            )
        if min(self.states, self.segment_tokens) < 1 or not 0 < self.smoothing < 1:
            raise ValueError(
                "states and segment_tokens must be positive, and smoothing between 0 and 1."
            )


class HmmParameters(NamedTuple):
    """Initial-state, transition and emission probabilities, or the corresponding expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def filled_from(self, flat_values: np.ndarray) -> HmmParameters:
        """Unflatten a vector produced by :meth:`flat`, using this instance's shapes."""
        chunks = np.split(flat_values, np.cumsum([param.size for param in self[:-1]]))
        return HmmParameters(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence, using a vectorized scaled forward pass."""
        order, steps = _to_time_major(symbols, offsets[:-1], np.diff(offsets))
        log_probs = np.zeros(len(order))
        for _, scale in self._forward(steps):
            log_probs[: len(scale)] += np.log10(scale)
        return log_probs[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> HmmParameters:
        """Compute the expected start, transition and emission counts with the forward-backward algorithm."""
        _, steps = _to_time_major(symbols, starts, lengths)
        forward = list(self._forward(steps))
        transition_sums = np.zeros(self.transition.shape)
        weighted_beta = self.emission[:, :0]
        for step, (alpha, scale) in zip(reversed(steps), reversed(forward)):
            num_continuing = weighted_beta.shape[1]
            transition_sums += alpha[:, :num_continuing] @ weighted_beta.T
            beta = self.transition @ weighted_beta
            alpha[:, :num_continuing] *= beta
            weighted_beta = self.emission.take(step, axis=1) / scale
            weighted_beta[:, :num_continuing] *= beta
        observations = np.concatenate(steps)
        posterior = np.hstack([gamma for gamma, _ in forward])
        emission_counts = np.stack(
            [
                np.bincount(observations, state_probs, self.emission.shape[1])
                for state_probs in posterior
            ]
        )
        return HmmParameters(
            forward[0][0].sum(axis=1),
            transition_sums * self.transition,
            emission_counts,
        )

    def _forward(
        self, steps: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per time step, each sequence's state distribution and the conditional probability of its symbol."""
        prior = self.start[:, None]
        for step in steps:
            alpha = self.emission.take(step, axis=1) * prior[:, : len(step)]
            scale = alpha.sum(axis=0)
            alpha /= scale
            prior = self.transition.T @ alpha
            yield alpha, scale


class Alphabet(NamedTuple):
    """The symbol vocabulary, in order: the end token, the rare-word classes and the ``frequent`` words.

    A symbol's weight is the sum of its words' add-one counts, including one out-of-vocabulary word per class.
    """

    frequent: pa.Array
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the ``word, count`` table and token totals of its training corpus."""

    chain: HmmParameters
    alphabet: Alphabet
    words: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, documents_df: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score new documents, returning the same columns as :func:`fit_and_score` except ``training``."""
        encoded_df = _encode_documents(
            _select_texts(documents_df, key, text, lit(False)), self.alphabet
        )
        return self._score(encoded_df).drop("training").withColumnRenamed("id", key)

    def _score(self, encoded_df: DataFrame) -> DataFrame:
        broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(
            (*self.chain, self.alphabet.weights)
        )
        scored_df = encoded_df.select("row", "id", "training", "symbols").mapInArrow(
            partial(_score_symbols, broadcast_params),
            "row long, id long, training boolean, n_tokens long, n_own long, own_logs double, symbol_score double",
        )
        # Pre-aggregate to one row per word per batch slice, so even out-of-vocabulary words can't skew the join.
        occurrences_df = encoded_df.select("row", "rare").mapInArrow(
            _count_rare_word_occurrences, "word binary, rows array<long>"
        )
        matched_df = occurrences_df.join(self.words, "word").select(
            explode("rows").alias("row"), "count"
        )
        rare_stats_df = matched_df.groupBy("row").agg(
            F.count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS rare_logs")
        )
        denominator = self.train_tokens + self.distinct_tokens + 1
        return scored_df.join(rare_stats_df, "row", "left").selectExpr(
            "id",
            "training",
            "n_tokens",
            "n_own + coalesce(n_rare, 0) AS n_known",
            f"{self.train_tokens}L AS train_tokens",
            f"own_logs + coalesce(rare_logs, 0) - n_tokens * log10({denominator}) AS base_score",
            "symbol_score + coalesce(rare_logs, 0) AS score",
        )


def fit_and_score(
    documents_df: DataFrame,
    is_training: Column | None = None,
    settings: MarkovSettings = MarkovSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``is_training`` is true (all rows by default) and score every row.

    The output columns are ``key``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model) and ``score`` (log10
    probability under the HMM). Other input columns are ignored. A null text is treated as empty, so it has only
    the end token. Each row is counted and scored independently, even if its id is duplicated or null. With no
    training rows, the HMM is uniform.
    """
    texts_df = _select_texts(
        documents_df, key, text, lit(True) if is_training is None else is_training
    )
    partial_counts_df = (
        texts_df.filter("training")
        .select("text")
        .mapInArrow(_count_words, "word binary, count long")
    )
    word_counts_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct = word_counts_df.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    alphabet = _build_alphabet(word_counts_df, num_tokens, settings)
    encoded_df = _encode_documents(texts_df, alphabet)
    params = baum_welch(
        encoded_df.filter("training").select("symbols"), alphabet.weights, settings
    )
    model = LanguageModel(params, alphabet, word_counts_df, num_tokens, num_distinct)
    return model, model._score(encoded_df).withColumnRenamed("id", key)


def baum_welch(
    sequences_df: DataFrame, weights: np.ndarray, settings: MarkovSettings
) -> HmmParameters:
    """Fit an HMM to a column of 16-bit ``symbols`` whose overall frequencies are approximated by ``weights``.

    Each task sums the expected counts of its partition, and a shuffle aggregates the partial sums by chunk.
    Only the totals, which are the same size as the parameters, are collected to the driver.
    """
    num_states = settings.states
    unigram = weights / weights.sum()
    uniform = np.full(num_states, 1 / num_states)
    # Break symmetry with high self-transition probabilities and random emissions, or the states would stay alike.
    emission_weights = unigram * np.random.default_rng(settings.seed).lognormal(
        size=(num_states, len(unigram))
    )
    params = HmmParameters(
        uniform,
        0.95 * np.eye(num_states) + 0.05 * uniform,
        emission_weights / emission_weights.sum(axis=1, keepdims=True),
    )

    def normalize_and_smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        counts = counts + prior
        return (1 - settings.smoothing) * counts / counts.sum(
            axis=-1, keepdims=True
        ) + settings.smoothing * prior

    for iteration in range(1, settings.iterations + 1):
        broadcast_params = sequences_df.sparkSession.sparkContext.broadcast(
            tuple(params)
        )
        partial_counts_df = sequences_df.mapInArrow(
            partial(
                _compute_expected_counts, broadcast_params, settings.segment_tokens
            ),
            "at long, sums binary",
        )
        totals = (
            partial_counts_df.repartition("at")
            .mapInArrow(_sum_expected_counts, partial_counts_df.schema)
            .toArrow()
        )
        broadcast_params.destroy()
        flat_counts = (
            flatten_bytes(totals.sort_by("at")["sums"])[0].view(np.float64)
            if len(totals)
            else 0 * params.flat()
        )
        params = HmmParameters(
            *map(
                normalize_and_smooth,
                params.filled_from(flat_counts),
                (uniform, uniform, unigram),
            )
        )
        log.info("Finished Baum-Welch pass %d of %d", iteration, settings.iterations)
    return params


def _select_texts(
    documents_df: DataFrame, key: str, text: str, is_training: Column
) -> DataFrame:
    return documents_df.select(
        column(key).cast("long"), is_training.eqNullSafe(True), sanitize_text(text)
    ).toDF("id", "training", "text")


def _build_alphabet(
    word_counts_df: DataFrame, num_tokens: int, settings: MarkovSettings
) -> Alphabet:
    """Select the frequent words and compute the symbol weights. The empty string represents the end token."""
    candidates_df = word_counts_df.filter(
        col("count") >= max(settings.min_count, num_tokens / _MAX_CANDIDATE_WORDS)
    )
    top_words_df = (
        candidates_df.filter("length(word) > 0")
        .orderBy(desc("count"), "word")
        .limit(settings.frequent_words)
    )
    frequent_words = top_words_df.toArrow()["word"].combine_chunks().cast(pa.binary())

    def map_to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": words_to_symbols(batch["word"], frequent_words),
                    "count": batch["count"],
                }
            )

    symbol_counts = (
        word_counts_df.mapInArrow(map_to_symbols, "symbol long, count long")
        .groupBy("symbol")
        .agg(expr("sum(count + 1)"))
        .toArrow()
    )
    weights = np.zeros(1 + _NUM_RARE_WORD_CLASSES + len(frequent_words))
    weights[_END_SYMBOL] = 1
    weights[symbol_counts[0].to_numpy()] = symbol_counts[1].to_numpy()
    weights[1 : 1 + _NUM_RARE_WORD_CLASSES] += 1
    return Alphabet(frequent_words, weights)


def words_to_symbols(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Map each frequent word to its dedicated symbol and each rare word to its suffix hash class."""
    data, offsets = flatten_bytes(words)
    data = np.append(data, np.uint8(0))
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[
                np.where(offset_from_end <= lengths, offsets[1:] - offset_from_end, -1)
            ]
        )
    classes = np.where(
        lengths > 0,
        1 + (splitmix64(suffixes) % _NUM_RARE_WORD_CLASSES).astype(np.int64),
        _END_SYMBOL,
    )
    vocab_indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
    return np.where(
        vocab_indices >= 0, 1 + _NUM_RARE_WORD_CLASSES + vocab_indices, classes
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the word dictionary, each token's dictionary index and each text's token offset."""
    words = find_words(texts)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
        dictionary, indices, _ = _dictionary_encode_words(pc.ascii_lower(batch["text"]))
        counts = np.append(np.bincount(indices), len(batch))
        yield pa.record_batch(
            {"word": pa.concat_arrays([dictionary, pa.array([b""])]), "count": counts}
        )


def _encode_documents(texts_df: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Encode each text as its symbols and rare words. Materializing the result makes ``row`` a stable unique id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
            dictionary, indices, offsets = _dictionary_encode_words(
                pc.ascii_lower(batch["text"])
            )
            symbols = words_to_symbols(dictionary, alphabet.frequent).astype("<u2")[
                indices
            ]
            sequences = to_binary_array(
                np.insert(symbols, offsets[1:], _END_SYMBOL),
                offsets + np.arange(len(offsets)),
            )
            rare_positions = np.flatnonzero(symbols <= _NUM_RARE_WORD_CLASSES)
            rare_words = pc.binary_join(
                to_list_array(
                    dictionary.take(indices[rare_positions]),
                    np.searchsorted(rare_positions, offsets),
                ),
                b" ",
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "training": batch["training"],
                    "symbols": sequences,
                    "rare": rare_words,
                }
            )

    return stored(
        texts_df.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def _to_time_major(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sequence order by descending length and, per time step, the symbols of the active sequences."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sorted_starts = starts[order]
    return order, [
        symbols[t:].take(sorted_starts[:count]).astype(np.intp)
        for t, count in enumerate(active_counts)
    ]


def _compute_expected_counts(
    shared: Broadcast, segment: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    params = HmmParameters(*(param.astype(np.float32) for param in shared.value))
    totals = np.zeros(len(params.flat()))
    for batch in batches:
        data, offsets = flatten_bytes(batch["symbols"])
        offsets = offsets // 2
        segment_counts = -(-np.diff(offsets) // segment)
        starts = np.repeat(offsets[:-1], segment_counts) + segment * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        lengths = np.diff(starts, append=offsets[-1])
        length_order = np.argsort(lengths, kind="stable")
        for chunk in iter_bounded_slices(
            lengths_to_offsets(lengths[length_order]), _TRAINING_TOKENS_PER_BATCH
        ):
            totals += params.expected_counts(
                data.view("<u2"),
                starts[length_order[chunk]],
                lengths[length_order[chunk]],
            ).flat()
    if totals.any():
        chunk_starts = np.arange(0, len(totals), _COUNTS_PER_ROW)
        yield pa.record_batch(
            {
                "at": chunk_starts,
                "sums": to_binary_array(totals, np.append(chunk_starts, len(totals))),
            }
        )


def _sum_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, sums in zip(batch["at"].to_pylist(), batch["sums"]):
            totals[offset] = totals.get(offset, 0) + np.frombuffer(sums.as_buffer())
    if totals:
        yield pa.record_batch(
            {"at": list(totals), "sums": [sums.tobytes() for sums in totals.values()]}
        )


def _score_symbols(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the score terms that don't depend on rare-word counts.

    A rare word's in-class probability is its add-one count over its class weight; the numerator is joined in later.
    """
    params = HmmParameters(*shared.value[:-1])
    weights = shared.value[-1]
    is_rare_class = np.zeros(len(weights), bool)
    is_rare_class[1 : 1 + _NUM_RARE_WORD_CLASSES] = True
    lookup_tables = [
        ~is_rare_class & (weights > 1),
        np.log10(weights) * ~is_rare_class,
        np.log10(weights) * is_rare_class,
    ]
    for batch in slice_text_batches(batches, "symbols", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["symbols"])
        symbols, offsets = data.view("<u2"), offsets // 2
        num_known, word_log_weights, class_log_weights = (
            np.add.reduceat(table[symbols], offsets[:-1]) for table in lookup_tables
        )
        metrics = {
            "n_tokens": np.diff(offsets),
            "n_own": num_known,
            "own_logs": word_log_weights,
        }
        metrics["symbol_score"] = (
            params.log_likelihoods(symbols, offsets) - class_log_weights
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("row", "id", "training")} | metrics
        )


def _count_rare_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "rare", _SLICE_BYTES):
        dictionary, indices, offsets = _dictionary_encode_words(batch["rare"])
        row_ids = batch["row"].to_numpy()[
            offsets_to_parent_indices(offsets)[np.argsort(indices)]
        ]
        yield pa.record_batch(
            {
                "word": dictionary,
                "rows": to_list_array(
                    row_ids, lengths_to_offsets(np.bincount(indices))
                ),
            }
        )
