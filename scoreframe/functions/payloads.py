"""Parsing of JSON payloads whose schema is not known in advance.

Payloads are parsed in Python, in Arrow batches. ``from_json`` cannot sanitize keys, distinguish ``7`` from
``"7"`` in a map or detect trailing text after the object, and working around that with column expressions
is several times more expensive than using the standard library parser.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

import scoreframe.functions
from scoreframe.functions.names import clean_name
from scoreframe.functions.numbers import whole_number

# Pickle the functions used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(scoreframe.functions)

JsonObject = dict[str, Any]
"""A parsed JSON object with sanitized keys. Numbers are kept as their raw ``bytes`` to avoid precision loss."""

_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*"?|[][{}]|[^][{}"]+', re.DOTALL)


class PayloadExtractor(NamedTuple):
    """A per-payload extraction function and its Arrow type, with optional per-batch post-processing."""

    take: Callable[[JsonObject], Any]
    arrow_type: pa.DataType
    finish: Callable[[pa.Array], pa.Array] | None = None
    finished_type: pa.DataType | None = None

    def then(
        self, finish: Callable[[pa.Array], pa.Array], finished_type: pa.DataType
    ) -> PayloadExtractor:
        """Post-process each batch with ``finish`` inside the parsing UDF, so only its result is sent to the JVM."""
        return self._replace(finish=finish, finished_type=finished_type)


def key_count_extractor() -> PayloadExtractor:
    """Return an extractor for the number of distinct keys."""
    return PayloadExtractor(len, pa.int32())


def null_flags_extractor() -> PayloadExtractor:
    """Return an extractor that maps each key to whether its value is null."""
    return PayloadExtractor(
        lambda obj: [(key, value is None) for key, value in obj.items()],
        pa.map_(pa.string(), pa.bool_()),
    )


def number_extractor(keys: Sequence[str | None]) -> PayloadExtractor:
    """Return an extractor for the numeric values of the distinct ``keys``. True is 1; other or missing values are 0."""
    num_keys = len(keys)
    index_by_key = {key: index for index, key in enumerate(keys)}

    def extract_numbers(obj: JsonObject) -> list[float]:
        numbers = [0.0] * num_keys
        for key, value in obj.items():
            if (isinstance(value, bytes) or value is True) and key in index_by_key:
                numbers[index_by_key[key]] = float(value)
        return numbers

    return PayloadExtractor(extract_numbers, pa.list_(pa.float64()))


def scalar_extractor(keys: Sequence[str]) -> PayloadExtractor:
    """Return an extractor for the ``text`` or ``number`` value of each key. Both are null for other types."""

    def to_scalar(value: Any) -> tuple[bytes | None, float | None]:
        text = (
            value.encode(errors="backslashreplace") if isinstance(value, str) else None
        )
        return text, float(value) if isinstance(value, bytes) else None

    scalar_type = pa.struct({"text": pa.string(), "number": pa.float64()})
    return PayloadExtractor(
        lambda obj: [to_scalar(obj.get(key)) for key in keys], pa.list_(scalar_type)
    )


def parse_payloads(payload: Column, id_key: str, extractor: PayloadExtractor) -> Column:
    """Parse each payload into a struct of ``id`` (the integer at ``id_key``) and ``extracted`` (the extractor output).

    The struct is null unless the payload is exactly one JSON object.
    """
    extract = extractor.take
    postprocess = extractor.finish
    parsed_type = pa.struct({"id": pa.int64(), "extracted": extractor.arrow_type})
    result_type = (
        pa.struct({"id": pa.int64(), "extracted": extractor.finished_type})
        if postprocess
        else parsed_type
    )

    def parse_batch(payloads: pa.Array) -> pa.Array:
        objects = map(make_json_object_parser(), payloads.to_pylist())
        records = [
            None if obj is None else (_parse_id(obj.get(id_key)), extract(obj))
            for obj in objects
        ]
        parsed = pa.array(records, parsed_type)
        if not postprocess:
            return parsed
        ids, extracted = parsed.flatten()
        return pa.StructArray.from_arrays(
            [ids, postprocess(extracted)],
            fields=list(result_type),
            mask=parsed.is_null(),
        )

    return arrow_udf(parse_batch, from_arrow_type(result_type))(payload)


def make_json_object_parser() -> Callable[[str | None], JsonObject | None]:
    """Return a parser for the top-level fields of a JSON object. It returns None for any other input.

    An unquoted NaN is parsed as null. If keys collide after sanitizing, the last value is kept.
    """
    clean_key = cache(clean_name)
    decoder = json.JSONDecoder(
        parse_float=str.encode,
        parse_int=str.encode,
        parse_constant=_parse_json_constant,
        object_pairs_hook=lambda pairs: {clean_key(key): value for key, value in pairs},
    )

    def parse(payload: str | None) -> JsonObject | None:
        try:
            decoded = _decode_nested_json(decoder, payload or "")
        except ValueError:
            return None
        return decoded if isinstance(decoded, dict) else None

    return parse


def _decode_nested_json(decoder: json.JSONDecoder, text: str) -> Any:
    """Decode JSON. If it exceeds the recursion limit, validate nested values bottom-up and replace them with ``[]``."""
    try:
        return decoder.decode(text)
    except RecursionError:
        stack: list[list[str]] = [[]]
        for token in _JSON_TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                decoder.decode("".join(stack.pop()))
                stack[-1].append("[]")
        if len(stack) != 2:
            raise ValueError(
                "The brackets of this JSON don't close exactly one value."
            ) from None
        return decoder.decode("".join(stack[0] + stack[1]))


def _parse_json_constant(word: str) -> None:
    if word != "NaN":
        raise ValueError(f"{word} is not JSON.")


def _parse_id(value: Any) -> int | None:
    text = value.decode() if isinstance(value, bytes) else value
    return whole_number(text) if isinstance(text, str) else None
