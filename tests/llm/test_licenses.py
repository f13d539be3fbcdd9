"""Tests for license detection: exact phrase matching against brute force, and fuzzy matching of edited notices."""

import re

import pytest

from scoreframe.llm import queries
from scoreframe.llm.license_templates import NOTICE_TEMPLATES
from scoreframe.llm.licenses import WORD_PATTERN, find_licenses
from tests.llm.corpora import DOCUMENT_SCHEMA, ascii_lower
from tests.support import assert_same_rows, get_physical_plan

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
MIT_WORDS = re.findall(
    WORD_PATTERN,
    next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit").lower(),
)


def compute_expected_stats(doc_id, text):
    tokens = re.findall(WORD_PATTERN, ascii_lower(text))
    matches = [
        (pos, label)
        for label, phrase in PHRASES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_report_counts_all_phrase_occurrences(spark, odd_rows, tmp_path):
    texts = [
        "MIT License",
        "mit_license; MIT\nLICENSE mit license. Apache-License, GNU General Public License",
        "submit license, mit licenses, MİT license, mit license, general public use license mit",
        "mit license " * 500,
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    ]
    rows = [*odd_rows, *((1000 + i, text, None) for i, text in enumerate(texts))]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.license_report(spark, str(tmp_path))
    result = report_df.collect()
    assert_same_rows(
        [row[:6] for row in result],
        [compute_expected_stats(*pair) for pair in {row[:2] for row in rows}],
    )
    assert {row.doc_id: (row.labels, row.score) for row in result if row.score} == {
        1000: ("mit", 1),
        1001: ("apache,gpl,mit", 1),
        1003: ("mit", 1),
        1004: ("all-rights-reserved,cc-by-nc", 1),
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    num_words = len(MIT_WORDS)
    variants = [
        MIT_WORDS,
        [*MIT_WORDS[:12], "quite", "freely", *MIT_WORDS[12:30], *MIT_WORDS[31:]],
        [*MIT_WORDS[:20], "changed", *MIT_WORDS[21:]],
        MIT_WORDS * 2,
        MIT_WORDS[:20],
        [*MIT_WORDS[25:], *MIT_WORDS[:25]],
        [*MIT_WORDS[:4], *["other"] * (num_words - 8), *MIT_WORDS[-4:]],
    ]
    rows = [
        (doc_id, " ".join(["some", "preface", *variant, "the", "end"]), None)
        for doc_id, variant in enumerate(variants)
    ]
    result = (
        find_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [
            (match.label, match.first_word, match.n_words, match.similarity)
            for match in row.matches
        ]
        for row in result
    ] == [
        [("mit", 2, num_words, 1)],
        [("mit", 2, num_words + 1, pytest.approx(1 - 3 / (num_words + 1)))],
        [("mit", 2, num_words, pytest.approx(1 - 1 / num_words))],
        [("mit", 2, num_words, 1), ("mit", 2 + num_words, num_words, 1)],
        [],
        [],
        [],
    ]


def test_handles_column_name_collisions_and_empty_input(
    odd_documents, odd_rows, no_documents
):
    assert find_licenses(odd_documents).where("size(matches) = 0").count() == len(
        {row[:2] for row in odd_rows}
    )
    assert find_licenses(no_documents).collect() == []
