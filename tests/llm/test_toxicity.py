"""Tests for the toxicity model's held-out accuracy and sentence-level attribution."""

import random

import pytest

from scoreframe.llm import queries
from scoreframe.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import compute_rank_auc

LABEL_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for real insults.
INSULTS = ["zorgle", "Plimf", "wuzzock"]


def generate_document(doc_id):
    """Return a synthetic text and a list containing the (index, text) of its toxic sentence, if any."""
    rng = random.Random(doc_id)
    sentences = [
        generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(2, 25))
    ]
    toxic_index = rng.randrange(len(sentences)) if doc_id % 4 == 0 else None
    if toxic_index is not None:
        sentences[toxic_index] += f" {rng.choice(INSULTS)}, {generate_text(rng, 2)}"
    text = "".join(
        sentence + rng.choice([". ", "!\n", "? ", "\n"]) for sentence in sentences
    )
    return text, [] if toxic_index is None else [(toxic_index, sentences[toxic_index])]


def corpus(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id, generate_document(doc_id)[0], None) for doc_id in doc_ids],
        DOCUMENT_SCHEMA,
    ).coalesce(2)


@pytest.fixture(scope="module")
def insult_model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    settings = ToxicitySettings(max_documents_per_label=200)
    return ToxicityModel.fit(
        corpus(spark, range(600)), spark.createDataFrame(labels, LABEL_SCHEMA), settings
    )


def test_learns_toxic_sentences_from_document_labels(spark, insult_model):
    for row in insult_model.score(corpus(spark, range(1000, 1200))).collect():
        assert [
            (flagged.sentence, flagged.text) for flagged in row.offending
        ] == generate_document(row.doc_id)[1]
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)


def test_scores_combine_by_noisy_or_and_padding_does_not_mask_toxicity(
    spark, insult_model
):
    padding = "Ka lo mi. " * 300_000
    texts = ["ka lo", "ka lo. mi su! ta?", f"{padding}ZORGLE", "Ka lo mi. " * 2000]
    df = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    one_sentence, three_sentences, padded, long_clean = (
        insult_model.score(df).orderBy("doc_id").collect()
    )
    assert three_sentences.n_sentences == 3 and three_sentences.score == pytest.approx(
        1 - (1 - one_sentence.score) ** 3
    )
    assert [flagged.sentence for flagged in padded.offending] == [300_000]
    assert long_clean.score < 0.7


def test_edge_case_rows_are_scored_as_non_toxic(insult_model, odd_documents, odd_rows):
    scores = insult_model.score(odd_documents).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, *_ in odd_rows]
    assert all(0 <= row.score < 0.7 for row in scores)
    assert all(
        row.score == 0
        for row, (_, text, _) in zip(scores, odd_rows)
        if not (text or "").strip()
    )
    assert insult_model.keep_clean(odd_documents).collect() == odd_documents.collect()


def test_handles_empty_input_and_no_toxic_examples(spark, no_documents):
    clean_labels_df = spark.createDataFrame([(1, 0), (2, 0)], LABEL_SCHEMA)
    assert (
        ToxicityModel.fit(no_documents, clean_labels_df).score(no_documents).collect()
        == []
    )
    documents_df = corpus(spark, range(8))
    assert (
        ToxicityModel.fit(documents_df, clean_labels_df)
        .keep_clean(documents_df)
        .count()
        == 8
    )


def test_held_out_auc_and_accuracy_on_sample_corpus(spark, corpus_dir):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, corpus_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert compute_rank_auc(held_out.toxic, held_out.score) > 0.75
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
