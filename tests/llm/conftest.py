"""Shared fixtures for the corpus operator tests."""

import os
import random
from pathlib import Path

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text


@pytest.fixture(scope="session")
def corpus_dir():
    """Directory containing 1,000 documents, labels for a subset of them and 500 vectors."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case (doc_id, text, source) rows: duplicates, shared passages, nulls, and repetitive or unusual text."""
    rng = random.Random(7)
    passage = generate_text(rng, 60)
    story = generate_text(rng, 300)
    texts = [generate_text(rng, rng.randrange(1, 120)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, rng.randrange(20))} {passage}\n{generate_text(rng, rng.randrange(20))}"
        for _ in range(12)
    ]
    texts += [
        story,
        story,
        story.upper(),
        story.replace(" ", "\t \r\n"),
        f"{story} and more",
    ]
    texts += [story[:700] + story[720:], None, None, "", " \n\t", "one", "two words"]
    texts += ["É é İ K ß 漢字 🙂 " * 9, "É é İ K ß 漢字 🙂 " * 8]
    texts += [
        "a" * 500,
        "a" * 50,
        "a" * 49,
        "la " * 400,
        "la " * 13,
        "x" * 70_000,
        generate_text(rng, 30_000),
        "\0 \0\0",
    ]
    rng.shuffle(texts)
    sources = ["web", "web", "web", "Books", "é", None]
    rows = [(3 * i - 20, text, rng.choice(sources)) for i, text in enumerate(texts)]
    rows += [rows[3], (rows[5][0], story, "web")]
    return [*rows, (None, story, None), (None, None, None), (2**63 - 2, passage, "web")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """DataFrame of edge-case rows, plus columns whose names collide with the operators' internal or output columns."""
    colliding_columns = [
        "id",
        "row",
        "part",
        "size",
        "score",
        "n_words",
        "words",
        "code",
        "document",
        "`a.b`",
    ]
    df = spark.createDataFrame(odd_rows, DOCUMENT_SCHEMA).coalesce(3)
    return df.selectExpr("*", *(f"'x' AS {name}" for name in colliding_columns))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1)
