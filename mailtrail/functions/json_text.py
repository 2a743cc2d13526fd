"""Strict JSON parsing.

Spark's JSON functions ignore anything after the first value, accept single quotes, and accept an
object where an array is expected. With two records on one line, the second is silently dropped.
This module wraps the input as the first of exactly two fields in an envelope, so the parser has to
consume all of it, validating and parsing in a single pass. The envelope's keys are random, so input
that closes the envelope early can't forge them.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    from_json,
    get_json_object,
    lit,
    map_keys,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    when,
)

from mailtrail.schema import struct_ddl

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_OPENING = secrets.token_urlsafe(6)
_CLOSING = secrets.token_urlsafe(6)

# Matches any object, and makes the parser skip its fields.
ANY_OBJECT_SCHEMA = "struct<_unread: string>"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def parse_json_object(
    text: Column, schema: str, repair: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Parse `text` as a struct or map; return null unless it is exactly one JSON object.

    A field of the wrong type becomes null, as does an array or map containing such a value. The
    parser reports type mismatches the same way as recovered syntax errors, so these rare records
    are parsed again to distinguish the two. `repair` is applied only to their values.
    """

    def unwrap(envelope: Column) -> Column:
        value = envelope["_enclosed"][_OPENING]
        result = when(envelope["flawed"].isNull(), value).when(
            is_json_object(text), repair(value)
        )
        return when(_is_envelope_intact(envelope), result)

    return evaluate_once(_parse_in_envelope(text, schema), unwrap)


def parse_json_value(text: Column, schema: str) -> Column:
    """Parse `text`; return null unless it is exactly one JSON value that fully matches `schema`."""

    def unwrap(envelope: Column) -> Column:
        is_valid = _is_envelope_intact(envelope) & envelope["flawed"].isNull()
        return when(is_valid, envelope["_enclosed"][_OPENING])

    return evaluate_once(_parse_in_envelope(text, schema), unwrap)


def is_json_object(text: Column) -> Column:
    """Return true if `text` is exactly one JSON object, otherwise false."""
    return parse_json_value(text, ANY_OBJECT_SCHEMA).isNotNull()


def may_contain_quoted_object(text: Column) -> Column:
    """Cheaply check whether any string in the JSON `text` might start with a brace.

    When a field is read as text, such a string is indistinguishable from an object.
    """
    return text.contains('"{') | text.contains("\\u007")


def extract_string_fields(text: Column, *names: str) -> Column:
    """Extract top-level JSON fields into a struct; non-string values become null."""

    def to_struct(fields: Column) -> Column:
        return struct(*(string_or_null(fields[name]).alias(name) for name in names))

    return evaluate_once(
        parse_json_value(text, struct_ddl(dict.fromkeys(names, "variant"))), to_struct
    )


def string_or_null(variant: Column) -> Column:
    """Return the variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_type(variant: Column) -> Column:
    """Return the JSON type: 'null', 'string', 'number', 'boolean', 'array' or 'object'."""
    sql_to_json_type = {
        "VOID": "null",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = create_map(
        *(lit(name) for pair in sql_to_json_type.items() for name in pair)
    )
    sql_type = substring_index(schema_of_variant(variant), "<", 1)
    return coalesce(type_map[sql_type], lit("number"))


def unescape_surrogate_pairs(text: Column) -> Column:
    """Decode escaped surrogate pairs, such as emoji, in JSON text.

    When Spark reads a nested value as text, it writes only non-BMP characters as escape pairs.
    """
    tokens = regexp_extract_all(text, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"), 0)

    def decode_token(token: Column) -> Column:
        character = get_json_object(concat(lit('"'), token, lit('"')), "$")
        return when(token.startswith(r"\uD"), character).otherwise(token)

    unescaped = array_join(transform(tokens, decode_token), "")
    return when(text.contains(r"\uD"), unescaped).otherwise(text)


def _parse_in_envelope(text: Column, schema: str) -> Column:
    return from_json(
        concat(
            lit(f'{{"_enclosed":{{"{_OPENING}":'), text, lit(f',"{_CLOSING}":null}}}}')
        ),
        f"struct<_enclosed: map<string, {schema}>, flawed: string>",
        _JSON_OPTIONS,
    )


def _is_envelope_intact(envelope: Column) -> Column:
    return map_keys(envelope["_enclosed"]) == lit([_OPENING, _CLOSING])
