"""Strict parsing of JSON responses from the order and exchange rate APIs.

By default, `from_json` accepts a single object as an array, ignores content after the first value
and normalizes numbers (7.50 becomes 7.5). Raw ingestion must avoid all three.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on large payloads.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)

# A quote right after a letter or digit can only close a string, so this never matches inside one.
_NUMBER_FIELD_PATTERN = rf'"(?<=\w")\s*+:\s*+({_NUMBER_PATTERN})(?=\s*+[,}}])'

# These delimit the payload within its envelope. They are random so a payload cannot spoof them.
_SENTINEL = 2**52 + secrets.randbits(52)
_BODY_FIELD = f"body_{_SENTINEL}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_string_records(payload_col: str, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs of string fields, preserving numbers exactly as written.

    Return null unless the payload is one complete array of objects. `fields` must be plain identifiers.
    """
    numbers_quoted = F.regexp_replace(payload_col, _NUMBER_FIELD_PATTERN, '":"$1"')
    record_schema = ", ".join(f"`{name}` string" for name in fields)
    return _parse_object_array(numbers_quoted, f"struct<{record_schema}>", fields[0])


def infer_record_schemas(payload_col: str) -> Column:
    """List the top-level fields of each object in a JSON array as (field_name, json_kind) structs.

    Return null unless the payload is one complete array of objects.
    """
    strings_emptied = F.regexp_replace(payload_col, _KEY_OR_STRING_PATTERN, "$1$2$3")
    return F.transform(
        _parse_object_array(strings_emptied, "map<string, string>", "seal"),
        lambda record: F.transform(
            F.map_entries(record),
            lambda field: F.struct(
                field["key"].alias("field_name"),
                _infer_json_type(field["value"]).alias("json_kind"),
            ),
        ),
    )


def extract_rate(payload_col: str, currency: str) -> Column:
    """Extract `rates.<currency>` from one complete JSON object; null unless positive and finite."""
    responses = _parse_complete_json(
        F.col(payload_col),
        f"struct<rates: struct<`{currency}`: double>>",
        f'{{"rates":{{"{currency}":{_SENTINEL}}}}}',
        lambda response: response["rates"][currency] == _SENTINEL,
    )
    rates = F.transform(responses, lambda response: response["rates"][currency])
    return F.get(F.filter(rates, lambda rate: (rate > 0) & (rate < float("inf"))), 0)


def _infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a serialized value. String values must already have been emptied."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def _parse_object_array(
    json_text: Column, element_type: str, sentinel_field: str
) -> Column:
    arrays = _parse_complete_json(
        json_text,
        f"array<{element_type}>",
        f'[{{"{sentinel_field}":"{_SENTINEL}"}}]',
        lambda array: F.get(array, 0)[sentinel_field] == str(_SENTINEL),
    )
    return F.get(
        F.filter(arrays, lambda array: ~F.exists(array, lambda e: e.isNull())), 0
    )


def _parse_complete_json(
    json_text: Column,
    value_type: str,
    sentinel_json: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value into a single-element array, or return null if invalid.

    The input is wrapped in an array that ends with a sentinel of the same type. The sentinel is
    that array's second element only if the input is one value, with no truncation or trailing
    content. Lambdas bind the parsed envelope so that it is parsed only once.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_BODY_FIELD}":['), json_text, F.lit(f",{sentinel_json}]}}")
        ),
        f"{_BODY_FIELD} array<{value_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda e: e["corrupt"].isNull() & is_sentinel(F.get(e[_BODY_FIELD], 1)),
    )
    return F.slice(F.get(valid_envelopes, 0)[_BODY_FIELD], 1, 1)
