"""Tests for the hidden Markov language model against brute-force path enumeration and unigram counts."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from scoreframe.llm import queries
from scoreframe.llm.hidden_markov import (
    HmmParameters,
    MarkovSettings,
    baum_welch,
    fit_and_score,
    words_to_symbols,
)
from tests.llm.corpora import ascii_lower, words
from tests.support import assert_same_rows, to_tuples

SEQUENCES = [[0, 2, 1, 1, 3], [3], [1, 0, 2], [2, 2, 2, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = np.cumsum([0, *map(len, SEQUENCES)])


@pytest.fixture
def chain():
    rng = np.random.default_rng(0)
    return HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def compute_path_probabilities(hmm_params, sequence):
    start, transition, emission = hmm_params
    return {
        path: start[path[0]]
        * transition[path[:-1], path[1:]].prod()
        * emission[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def tokenize_with_eos(text):
    return [*words(ascii_lower(text)), ""]


def compute_unigram_stats(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize_with_eos(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_with_eos(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score


def test_forward_algorithm_matches_brute_force(chain):
    expected = [
        math.log10(sum(compute_path_probabilities(chain, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert chain.log_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_match_brute_force(chain):
    expected = chain.filled_from(0 * chain.flat())
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(chain, sequence)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            expected.start[path[0]] += posterior
            for state_pair in zip(path, path[1:]):
                expected.transition[state_pair] += posterior
            np.add.at(expected.emission, (path, sequence), posterior)
    assert chain.expected_counts(
        SYMBOLS, OFFSETS[:-1], np.diff(OFFSETS)
    ).flat() == pytest.approx(expected.flat())


def test_training_increases_likelihood_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = [
        (rng.integers(0, 3, 40) + 3 * (i % 2)).astype("<u2") for i in range(40)
    ]
    df = spark.createDataFrame(
        [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    )
    initial, single_partition, multi_partition = (
        baum_welch(
            df.coalesce(num_partitions),
            np.ones(6),
            MarkovSettings(states=2, iterations=iterations),
        )
        for num_partitions, iterations in [(1, 0), (1, 4), (4, 4)]
    )
    before, after = (
        hmm.log_likelihoods(np.concatenate(sequences), np.arange(41) * 40).sum()
        for hmm in (initial, multi_partition)
    )
    assert multi_partition.flat() == pytest.approx(single_partition.flat(), abs=1e-5)
    assert before < after and after / 1600 > math.log10(1 / 3.3)


def test_counts_and_document_scores_match_reference_on_edge_cases(
    odd_documents, odd_rows
):
    def is_training(doc_id):
        return doc_id is not None and doc_id % 5 != 0

    settings = MarkovSettings(states=3, iterations=1, frequent_words=50)
    model, scores_df = fit_and_score(odd_documents, col("doc_id") % 5 != 0, settings)
    rows = [(doc_id, text) for doc_id, text, _ in odd_rows]
    assert_same_rows(
        scores_df.drop("training", "score"), compute_unigram_stats(rows, is_training)
    )

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize_with_eos(text)
    )

    def compute_log_likelihood(text):
        symbols = words_to_symbols(
            pa.array([token.encode() for token in tokenize_with_eos(text)]),
            model.alphabet.frequent,
        )
        state, total = model.chain.start, 0.0
        for token, symbol in zip(tokenize_with_eos(text), symbols):
            state = (
                state
                * model.chain.emission[:, symbol]
                * (counts[token] + 1)
                / model.alphabet.weights[symbol]
            )
            (
                state,
                total,
            ) = state / state.sum() @ model.chain.transition, total + math.log10(
                state.sum()
            )
        return total

    expected = [(doc_id, compute_log_likelihood(text)) for doc_id, text in rows]
    assert_same_rows(model.score(odd_documents).select("doc_id", "score"), expected)
    assert all(
        probabilities.sum(axis=-1) == pytest.approx(1) for probabilities in model.chain
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    rows = to_tuples(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    scores = queries.language_model_scores(spark, corpus_dir).toArrow()
    expected = compute_unigram_stats(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows(scores.drop(["held_out", "score"]), expected)
    held_out = scores.to_pandas().query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2


def test_handles_empty_input_and_empty_training_set(
    no_documents, odd_documents, odd_rows
):
    settings = MarkovSettings(iterations=1)
    assert fit_and_score(no_documents, settings=settings)[1].collect() == []
    scores = fit_and_score(odd_documents, lit(False), settings)[1].collect()
    assert len(scores) == len(odd_rows)
    assert all(
        (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        and -1e9 < row.score < 0
        for row in scores
    )
