"""Pure Python reference implementations of upload and request parsing, using standard library parsers."""

import csv
import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from scoreframe.sources.schemas import APPLICATION_TEST

FORM_TYPES = APPLICATION_TEST.types
NULL_TOKENS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def clean_column_name(name):
    return "".join(
        char for char in name if char.isascii() and (char.isalnum() or char == "_")
    )


def as_decimal(text):
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
        else None
    )


def to_int_or_none(number):
    is_int64 = (
        number is not None
        and -(2**63) <= number < 2**63
        and number == number.to_integral_value()
    )
    return int(number) if is_int64 else None


def split_file(content):
    """Return a file's header and its numbered, non-empty lines. Fields are ``None`` for malformed lines."""
    header_line, *data_lines = re.split("\r?\n", content or "")
    header = [
        clean_column_name(name).lower()
        for name in next(csv.reader([header_line])) or [""]
    ]
    lines = []
    for line_no, text in enumerate(data_lines, start=2):
        if text:
            fields = [
                None if field in NULL_TOKENS else field
                for field in next(csv.reader([text]))
            ]
            lines.append(
                (
                    line_no,
                    text,
                    (
                        fields
                        if text.count('"') % 2 == 0 and len(fields) == len(header)
                        else None
                    ),
                )
            )
    return header, lines


def parse_form(header, fields):
    """Return a line's validation outcome and its parsed form, which is ``None`` if rejected."""
    if fields is None:
        return "bad_shape", None
    form = []
    for column, dtype in FORM_TYPES.items():
        value = fields[header.index(column)] if column in header else None
        if value is not None and dtype != "string":
            number = as_decimal(value)
            value = (
                to_int_or_none(number)
                if dtype == "bigint" or number is None
                else float(number)
            )
            if value is None:
                return "bad_number", None
        form.append(value)
    return ("no_id", None) if form[0] is None else ("accepted", tuple(form))


def iter_upload_lines(data_dir):
    """Yield ``(upload, line_no, text, outcome, form)`` for each data line of every upload."""
    for upload in read_rows(data_dir, "application_uploads"):
        header, lines = split_file(upload["content"])
        for line_no, text, fields in lines:
            yield upload, line_no, text, *parse_form(header, fields)


def parse_payload(payload):
    """Return a request's status, customer id and JSON fields keyed by sanitized name."""

    def reject_infinity(constant):
        if constant != "NaN":
            raise ValueError(constant)

    try:
        fields = json.loads(
            payload or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_infinity,
            object_pairs_hook=lambda pairs: {
                clean_column_name(key): value for key, value in pairs
            },
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", None, None
    raw_id = fields.get("sk_id_curr")
    customer_id = (
        to_int_or_none(as_decimal(str(raw_id)))
        if isinstance(raw_id, (str, Decimal))
        else None
    )
    return "no_id" if customer_id is None else "ok", customer_id, fields


def read_requests(data_dir):
    """Return all requests, including duplicates, as dicts with ``status``, ``customer_id`` and ``members`` added."""
    parsed_keys = ("status", "customer_id", "members")
    return [
        row | dict(zip(parsed_keys, parse_payload(row["payload"])))
        for row in read_rows(data_dir, "scoring_requests")
    ]


def read_scorable_requests(data_dir):
    """Return the JSON fields of each distinct valid request, keyed by request id."""
    return {
        row["request_id"]: row["members"]
        for row in read_requests(data_dir)
        if row["status"] == "ok"
    }


def extract_feature_values(fields, feature_names):
    """Build a feature vector from a request's numeric and boolean fields, matched by sanitized name."""
    values = [0.0] * len(feature_names)
    for key, value in fields.items():
        if key in feature_names and isinstance(value, (Decimal, bool)):
            values[feature_names.index(key)] = float(value)
    return values
