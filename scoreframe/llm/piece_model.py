"""Parse a SentencePiece model file and build an equivalent tokenizer with the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
"""The character that represents a space inside a piece."""

# Field numbers and enum values from SentencePiece's published protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _SELF_TEST = 1, 2, 3, 4
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model, and the ``serialized`` bytes it was parsed from."""

    serialized: bytes
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Read a ``.model`` file on the driver. Executors do not need access to the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized protobuf model, raising ValueError if this backend can't reproduce it."""
        entries = [
            dict(_fields(value))
            for field_number, value in _fields(serialized)
            if field_number == _PIECES
        ]
        pieces = [
            Piece(
                entry[_TEXT].decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                entry.get(_KIND, NORMAL),
            )
            for entry in entries
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in _fields(serialized)
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or not any(
            piece.kind == UNKNOWN for piece in pieces
        ):
            raise ValueError(
                "Only unigram and BPE models with a piece for unknown text are supported."
            )
        has_multiword_pieces = any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        if (
            has_multiword_pieces
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "Only models whose pieces have their space markers at the front are supported."
            )
        whitespace_flags = (
            bool(normalizer.get(setting, 1))
            for setting in (_DUMMY_PREFIX, _TRIM_SPACES)
        )
        byte_fallback = bool(trainer.get(_BYTE_FALLBACK))
        return cls(
            serialized,
            pieces,
            algorithm,
            byte_fallback,
            normalizer.get(_CHARACTER_MAP, b""),
            *whitespace_flags,
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Return the normalizer to apply before adding the dummy prefix, or None if none is needed."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trim_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Return a tokenizer for text that is already normalized and prefixed."""
        # Model input never contains a literal space, so space-prefixed tokens can be decoded but never matched.
        tokens = [
            f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL, UNUSED) else piece.text
            for piece in self.pieces
        ]
        unk_id = next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )
        tokens[unk_id] = _UNKNOWN_SURFACE
        tokenizer = Tokenizer(
            self._unigram(tokens, unk_id)
            if self.algorithm == UNIGRAM
            else self._bpe(tokens, unk_id)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(WORD_BOUNDARY_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return tokenizer

    def without_normalizing(self) -> bytes:
        """Return the serialized model with normalization disabled by appending overriding protobuf fields."""
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _TRIM_SPACES << 3, 0]
        )
        model_fields = [
            (number, value)
            for number, value in _fields(self.serialized)
            if number < _SELF_TEST
        ]
        return b"".join(
            _encode_protobuf_field(number, value)
            for number, value in [*model_fields, (_NORMALIZER, overrides)]
        )

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        # A literal byte token such as "<0x41>" must score below any other segmentation of its six characters.
        byte_score = 6 * (min(piece.score for piece in self.pieces) - 1)
        scores = [
            byte_score if piece.kind == BYTE else piece.score for piece in self.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model. The file stores no merges, so use all piece pairs that form a piece, ranked by score."""
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # On tied scores, as in runs of spaces, the leftmost merge takes priority, so prefer the longer left piece.
        merges.sort(
            key=lambda merge: (-scores["".join(merge)], -len(merge[0]), -len(merge[1]))
        )
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        return models.BPE(
            vocabulary,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for i, byte in enumerate(message[offset : offset + 10]):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                offset += i + 1
                return value
        raise ValueError("This is not a SentencePiece model: a number is cut off.")

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}.get(wire_type)
        if size is None or offset + size > len(message):
            raise ValueError(
                "This is not a SentencePiece model: a field is cut off or of an unknown type."
            )
        yield field_number, message[offset : offset + size]
        offset += size


def _encode_protobuf_field(field_number: int, value: bytes) -> bytes:
    header, size = [field_number << 3 | 2], len(value)
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        header.append(low_bits | 0x80)
    return bytes([*header, size]) + value
