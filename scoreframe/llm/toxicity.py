"""Toxicity classification by multiple-instance learning: train on document labels and score sentences.

Sentence toxicity is a logistic model over word, prefix and suffix features, called cues. A document is toxic
unless all its sentences are clean, following the noisy-or model of Maron and Lozano-Perez, "A Framework for
Multiple-Instance Learning" (1998). Weights are non-negative, so padding with benign text can't hide toxic
content. An L1 penalty keeps only the few features that explain many documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, log

from scoreframe.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets_to_parent_indices,
    splitmix64,
    iter_bounded_slices,
)
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column, find_words, slice_text_batches, sanitize_text
from scoreframe.operators.sampling import sample_exact
from scoreframe.operators.shaping import union_tables
from scoreframe.runtime import get_shuffle_parallelism

THRESHOLD = 0.7
"""The minimum score at which a document is classified as toxic."""

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_LENGTHS = (4, 5, 6)
_SUFFIX_LENGTHS = (5,)
_SLICE_BYTES = 2 << 20
_PREDICTION_SCHEMA = "score double, n_sentences long, offending array<struct<sentence: long, score: double, text: string>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    Attributes:
        max_documents_per_label: Maximum training sample size per class, sampled by a hash of the id. Each
            class is reweighted to its proportion of all labelled documents.
        max_cues: Maximum number of candidate features.
        min_documents: Minimum number of distinct toxic texts that must contain a feature.
        min_lift: Minimum ratio of a feature's rate in toxic documents to its rate in clean ones.
        penalty: L1 regularization strength, in units of one document's log loss.
        steps: Number of gradient steps.
    """

    max_documents_per_label: int = 10_000
    max_cues: int = 20_000
    min_documents: int = 2
    min_lift: float = 3.0
    penalty: float = 0.2
    steps: int = 600


class _Sentences(NamedTuple):
    """Sentences in a batch of texts, split at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    of_word: np.ndarray
    cues: np.ndarray
    """One row per feature type and one column per word."""

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, ``vocabulary`` index) pairs of the matching features."""
        feature_idx = (
            pc.index_in(self.cues.ravel(), pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(feature_idx >= 0)
        pairs = np.unique(
            self.of_word[matches % max(len(self.of_word), 1)] << 32
            | feature_idx[matches]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted feature weights and a bias, the log-odds of a sentence with no matching features."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

        Null labels and null ids are ignored. Texts are deduplicated, and conflicting labels resolve to 1.
        Without toxic examples, every text scores about 0.
        """
        labels_df = labels.select(
            column(key).alias("id"), column(label).cast("int").alias("toxic")
        )
        labels_df = (
            labels_df.filter("toxic IN (0, 1)")
            .groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts_df = documents.select(
            column(key).alias("id"), sanitize_text(text).alias("text")
        )
        labels_df = stored(labels_df.join(texts_df.select("id"), "id", "left_semi"))
        sampled_labels_df = union_tables(
            sample_exact(
                labels_df.filter(col("toxic") == value),
                ["id"],
                settings.max_documents_per_label,
                seed=0,
            )
            for value in (0, 1)
        )
        sample_df = (
            texts_df.join(broadcast(sampled_labels_df), "id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        sample_df = stored(
            sample_df.repartition(
                get_shuffle_parallelism(documents.sparkSession), "text"
            )
        )
        label_counts = _count_by_class(labels_df)
        sample_counts = _count_by_class(sample_df)

        cues = _select_features(sample_df, sample_counts, settings)
        bag_schema = (
            "toxic int, n_sentences long, sentences array<long>, cues array<long>"
        )
        bags = sample_df.mapInArrow(
            partial(_build_feature_bags, cues), bag_schema
        ).toArrow()
        class_weights = (
            label_counts
            / np.maximum(sample_counts, 1)
            * sample_counts.sum()
            / max(label_counts.sum(), 1)
        )
        weights, bias = _fit_noisy_or(bags, class_weights, len(cues), settings)
        return cls(cues[weights > 0], weights[weights > 0], bias)

    def judge(self, text: Column, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of a text's ``score``, ``n_sentences`` and its ``offending`` sentences.

        Offending sentences score at least ``sentence_threshold``. Each has a zero-based index, score and text.
        """
        score_slice = partial(
            _score_texts, self.cues, self.weights, self.bias, sentence_threshold
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            slices = list(
                iter_bounded_slices(flatten_bytes(texts)[1], _SLICE_BYTES)
            ) or [slice(0)]
            return pa.concat_arrays(
                [score_slice(texts[row_slice]) for row_slice in slices]
            )

        return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def score(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score each row on its text alone, returning ``key`` and the fields of :meth:`judge`.

        A text that is null or has no words scores 0.
        """
        scored_df = documents.select(
            column(key).alias("id"), self.judge(sanitize_text(text)).alias("verdict")
        )
        return scored_df.select(col("id").alias(key), "verdict.*")

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.filter(self.judge(sanitize_text(text))["score"] < threshold)


def _score_texts(
    cues: np.ndarray,
    weights: np.ndarray,
    bias: float,
    threshold: float,
    texts: pa.Array,
) -> pa.Array:
    sentences = _parse_sentences(texts)
    sentence_idx, feature_idx = sentences.hits(cues)
    evidence = np.logaddexp(
        0, bias + np.bincount(sentence_idx, weights[feature_idx], len(sentences.starts))
    )
    text_idx = offsets_to_parent_indices(sentences.offsets)
    scores = -np.expm1(-evidence)

    toxic_idx = np.flatnonzero(scores >= threshold)
    data = flatten_bytes(texts)[0]
    excerpts = [
        data[start:end].tobytes()
        for start, end in zip(sentences.starts[toxic_idx], sentences.ends[toxic_idx])
    ]
    fields = [
        toxic_idx - sentences.offsets[text_idx[toxic_idx]],
        scores[toxic_idx],
        pa.array(excerpts, pa.string()),
    ]
    offending = pa.StructArray.from_arrays(fields, ["sentence", "score", "text"])
    prediction_fields = [
        np.abs(np.expm1(-np.bincount(text_idx, evidence, len(texts)))),
        np.diff(sentences.offsets),
        to_list_array(offending, np.searchsorted(toxic_idx, sentences.offsets)),
    ]
    return pa.StructArray.from_arrays(
        prediction_fields, ["score", "n_sentences", "offending"]
    )


def _parse_sentences(texts: pa.Array) -> _Sentences:
    data, text_offsets, starts, ends, word_offsets = find_words(
        pc.ascii_lower(texts), _IS_WORD_BYTE
    )
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_terminator[:-1] &= data[1:] <= ord(" ")
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[word_offsets] = is_boundary[
        np.searchsorted(starts, np.flatnonzero(is_terminator | (data == ord("\n"))))
    ] = True
    bounds = np.flatnonzero(is_boundary)

    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = blocks[starts] << unused_bits >> unused_bits
    tail = blocks[np.maximum(ends - 8, starts)] << unused_bits
    # The top byte tags the feature type. Whole words are hashed from their length and first and last 8 bytes.
    cues = [splitmix64(splitmix64(head) + tail) + lengths.astype(np.uint64)]
    cues += [head & (1 << 8 * size) - 1 | size << 56 for size in _PREFIX_LENGTHS]
    cues += [tail >> 64 - 8 * size | 8 + size << 56 for size in _SUFFIX_LENGTHS]
    offsets = np.searchsorted(bounds, word_offsets)
    word_to_sentence = offsets_to_parent_indices(bounds)
    return _Sentences(
        starts[bounds[:-1]],
        ends[bounds[1:] - 1],
        offsets,
        word_to_sentence,
        np.stack(cues).view(np.int64),
    )


def _count_by_class(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(expr("count_if(toxic = 0)"), expr("count_if(toxic = 1)")).first()
    )


def _select_features(
    sample_df: DataFrame, class_counts: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return the features most strongly associated with toxic documents."""
    counts_df = sample_df.mapInArrow(
        _count_features, "cue long, clean long, toxic long"
    )
    totals_df = counts_df.groupBy("cue").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    lift = (
        col("toxic")
        / int(class_counts[1] + 1)
        / ((col("clean") + 0.5) / int(class_counts[0] + 1))
    )
    candidates_df = totals_df.filter(
        (col("toxic") >= settings.min_documents) & (lift >= settings.min_lift)
    )
    selected_df = candidates_df.orderBy((col("toxic") * log(lift)).desc(), "cue").limit(
        settings.max_cues
    )
    return selected_df.toArrow()["cue"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency in clean and toxic texts."""
    for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
        sentences = _parse_sentences(batch["text"])
        text_idx = np.tile(
            offsets_to_parent_indices(sentences.offsets)[sentences.of_word],
            len(sentences.cues),
        )
        encoded = pa.array(sentences.cues.ravel()).dictionary_encode()
        pairs = np.sort(text_idx << 32 | encoded.indices.to_numpy())
        pairs = pairs[run_start_mask(pairs)]
        toxic = batch["toxic"].to_numpy()[pairs >> 32]
        counts = np.bincount(
            2 * (pairs & 0xFFFFFFFF) + toxic, minlength=2 * len(encoded.dictionary)
        )
        yield pa.record_batch(
            {"cue": encoded.dictionary, "clean": counts[0::2], "toxic": counts[1::2]}
        )


def _build_feature_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each text to its label, sentence count and (sentence, feature) index pairs."""
    for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
        sentences = _parse_sentences(batch["text"])
        sentence_idx, feature_idx = sentences.hits(cues)
        offsets = np.searchsorted(sentence_idx, sentences.offsets)
        index_columns = {
            "sentences": to_list_array(sentence_idx, offsets),
            "cues": to_list_array(feature_idx, offsets),
        }
        yield pa.record_batch(
            {"toxic": batch["toxic"], "n_sentences": np.diff(sentences.offsets)}
            | index_columns
        )


def _fit_noisy_or(
    bags: pa.Table,
    class_weights: np.ndarray,
    num_features: int,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Minimize regularized document log loss with Adam. Featureless sentences score the same, so are only counted."""
    toxic = bags["toxic"].to_numpy()
    (feature_idx, offsets), (sentence_ids, _) = flatten_lists(
        bags["cues"]
    ), flatten_lists(bags["sentences"])
    is_sentence_start = run_start_mask(
        offsets_to_parent_indices(offsets)
    ) | run_start_mask(sentence_ids)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = offsets_to_parent_indices(offsets)[is_sentence_start]
    num_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(bags)
    )

    parameters = np.append(np.zeros(num_features), -7.0)
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, settings.steps + 1):
        weights, bias = parameters[:-1], parameters[-1]
        # Evidence is -log P(clean), so a document's evidence is the sum over its sentences.
        evidence = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx])
        )
        baseline = np.logaddexp(0, bias)
        bag_evidence = (
            np.bincount(bag_idx, evidence, len(bags)) + num_featureless * baseline
        )
        bag_grad = class_weights[toxic] * np.where(
            toxic, -1 / np.expm1(np.clip(bag_evidence, 1e-9, 50)), 1.0
        )
        logit_grad = bag_grad[bag_idx] * -np.expm1(-evidence)
        gradient = np.append(
            np.bincount(feature_idx, logit_grad[sentence_idx], num_features),
            logit_grad.sum() - bag_grad @ num_featureless * np.expm1(-baseline),
        )
        gradient += settings.penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        # An epsilon of 1 lets weights supported by many documents grow faster than spurious ones.
        parameters -= (
            0.5
            * (1 - step / (settings.steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1)
        )
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])
