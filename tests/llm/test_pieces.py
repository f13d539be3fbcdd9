"""Tests for SentencePiece encoding and decoding: parity with the reference library and round trips."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from scoreframe.llm import queries
from scoreframe.llm.piece_codec import decode_ids, encode_texts
from scoreframe.llm.piece_model import (
    BYTE,
    CONTROL,
    WORD_BOUNDARY_MARKER,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tests.llm.corpora import DOCUMENT_SCHEMA

EDGE_CASE_TEXTS = [
    " leading and trailing  ",
    "<s> </s> <unk> <0x41> <sep>",
    f"a literal {WORD_BOUNDARY_MARKER} marker{WORD_BOUNDARY_MARKER}{WORD_BOUNDARY_MARKER} here",
    *("a" + " " * gap + "b" + " " * gap for gap in range(1, 40)),
    *(
        "".join(random.Random(seed).choices("ab  \n\t.-=é𝔘́字7", k=60))
        for seed in range(200)
    ),
]


@pytest.fixture(scope="module")
def piece_model():
    return queries.load_piece_model()


def build_toy_unigram_model():
    """Build a small unigram model with whitespace trimming and byte fallback enabled."""

    def encode_field(field_number, value):
        return bytes([field_number << 3 | 2, len(value)]) + value

    scores = {
        WORD_BOUNDARY_MARKER: -2.1,
        "a": -3.3,
        "b": -3.7,
        "ab": -4.9,
        "ba": -7.7,
        f"{WORD_BOUNDARY_MARKER}a": -3.05,
        f"{WORD_BOUNDARY_MARKER}bab": -5.3,
    }
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        ("<sep>", 0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    pieces += [
        (text, score, NORMAL)
        for text, score in (scores | dict.fromkeys("<0x41>", -9.0)).items()
    ]
    entries = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    byte_fallback = bytes([0x98, 0x02, 1])
    return PieceModel.parse(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, byte_fallback)
    )


@pytest.mark.parametrize("unigram", [False, True])
def test_encode_and_decode_match_sentencepiece(spark, piece_model, odd_rows, unigram):
    model = build_toy_unigram_model() if unigram else piece_model
    reference = SentencePieceProcessor(model_proto=model.serialized)
    texts = [*EDGE_CASE_TEXTS, *(text for _, text, _ in odd_rows)]
    df = spark.createDataFrame(
        [(*pair, None) for pair in enumerate(texts)], DOCUMENT_SCHEMA
    ).coalesce(2)
    encoded_df = encode_texts(df, model)
    for text, row, decoded in zip(
        texts,
        encoded_df.collect(),
        decode_ids(encoded_df, model).collect(),
        strict=True,
    ):
        expected = reference.encode(text or "")
        assert (row.token_ids, row.n_tokens, row.parity) == (
            expected,
            len(expected),
            True,
        )
        assert decoded.text == reference.decode(expected)
        assert row.round_trip == (decoded.text == (text or ""))
        assert unigram or row.round_trip == (WORD_BOUNDARY_MARKER not in (text or ""))


def test_incorrectly_rebuilt_model_fails_parity_check(spark):
    model = build_toy_unigram_model()
    model.pieces[:] = [
        piece._replace(score=-99) if piece.text == "ab" else piece
        for piece in model.pieces
    ]
    df = spark.createDataFrame(
        [(1, "a aab", None), (2, "a b", None)], DOCUMENT_SCHEMA
    ).coalesce(1)
    encoded = encode_texts(df, model).collect()
    assert [(row.parity, row.round_trip) for row in encoded] == [
        (False, True),
        (True, True),
    ]


def test_decode_handles_null_special_and_out_of_range_ids(spark, piece_model):
    reference = SentencePieceProcessor(model_proto=piece_model.serialized)
    hello_ids = reference.encode("hello there")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0],
        [*hello_ids, None],
        [*hello_ids, -1],
        [*hello_ids, 10**6],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    texts = [row.text for row in decode_ids(df, piece_model).collect()]
    assert texts == ["", "", "hello there", *[reference.decode([*hello_ids, 0])] * 4]


def test_sample_corpus_round_trips(spark, corpus_dir):
    verified_df = queries.encoded_documents(spark, corpus_dir).filter(
        "parity AND round_trip AND n_tokens > 0"
    )
    assert (
        verified_df.count()
        == queries.read_table(spark, corpus_dir, "documents").count()
    )


def test_handles_column_name_collisions_empty_input_and_truncated_model(
    piece_model, odd_documents, odd_rows, no_documents
):
    unverified_df = encode_texts(odd_documents, piece_model, verify=False)
    assert unverified_df.columns == ["doc_id", "token_ids", "n_tokens"]
    assert [row.doc_id for row in unverified_df.collect()] == [
        doc_id for doc_id, *_ in odd_rows
    ]
    assert (
        decode_ids(encode_texts(no_documents, piece_model), piece_model).collect() == []
    )
    with pytest.raises(ValueError, match="cut off"):
        PieceModel.parse(piece_model.serialized[:-3])
