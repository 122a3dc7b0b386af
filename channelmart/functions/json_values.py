"""Strict JSON parsing using Spark's variant type.

Spark's JSON readers are too permissive for a loader that must reject malformed files: they ignore
text after the first value, cannot distinguish a missing key from a null, and cast ``true`` to 1.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.functions.numbers import parse_integer
from channelmart.functions.times import parse_instant

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Prefix for numbers encoded as strings. Random per process to avoid collisions with input data.
_NUMBER_MARKER = uuid.uuid4().hex
# Java matches a character class fastest when it is greedy and has no ranges. The possessive
# groups prevent backtracking.
_SAFE_TOKENS_PATTERN = (
    r"""(?:[^"0123456789-]+|"(?:[^"\\]+|\\.)*+"|-?[0-9]{1,18}+(?![0-9.eE]))*+"""
)
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*:)"


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers that could lose precision when parsed as marker-prefixed strings.

    ``convert`` parses them exactly, and ``restore_numbers`` restores the original literals.
    The output is valid JSON if and only if the input is.
    """
    return F.regexp_replace(
        text,
        rf"\G({_SAFE_TOKENS_PATTERN})({_NUMBER_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2"',
    )


def restore_numbers(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return F.when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def starts_array(text: Column) -> Column:
    return text.startswith("[") | F.ltrim(text, F.lit(" \t\r\n")).startswith("[")


def parse_elements(text: Column, element_type: str = "variant") -> Column:
    """Parse JSON into an array, wrapping a non-array value as a single element.

    Returns null unless the text is exactly one JSON value. To verify that the parser consumed all
    input, the text's hash is appended as a sentinel and must be parsed as the next and final value.
    If ``element_type`` is ``string``, objects are returned as compact JSON text.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), _as_array(text), F.lit(",["), sentinel, F.lit("]]"))

    def unwrap(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        trailer = F.get(F.get(parsed, 1), 0).try_cast("bigint")
        is_single_value = starts_array(text) | (F.size(elements) == 1)
        return F.when(
            (F.size(parsed) == 2) & (trailer == sentinel) & is_single_value, elements
        )

    return let(
        F.from_json(wrapped, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS),
        unwrap,
    )


def count_objects(text: Column) -> Column:
    """For valid JSON, return a count that equals the element count only if all are objects."""
    objects = F.from_json(_as_array(text), "array<struct<unused: string>>")
    return F.array_size(F.array_compact(objects))


def _as_array(text: Column) -> Column:
    return F.when(starts_array(text), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or null."""
    type_names = F.expr(
        "map('STRI', 'string', 'BOOL', 'boolean', 'ARRA', 'array', 'OBJE', 'object',"
        " 'VOID', 'null', 'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number')"
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 4))


def is_present(value: Column) -> Column:
    """Check whether a field is present and not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def convert(value: Column, data_type: str) -> Column:
    """Cast a JSON value to a SQL type, returning null if it is incompatible or out of range.

    Integer types accept numbers, rounded half away from zero, and quoted integers. Timestamps
    accept ISO-8601 strings. Strings and booleans accept only the matching JSON type.
    """
    source_type = F.schema_of_variant(value)
    text = F.when(source_type == "STRING", value.try_cast("string"))
    if data_type == "string":
        return F.when(~text.startswith(_NUMBER_MARKER), text)
    if data_type == "timestamp":
        return let(text, parse_instant)
    if data_type == "boolean":
        return F.when(source_type == "BOOLEAN", value.try_cast("boolean"))
    rounded = value.try_cast("decimal(20,0)").try_cast(data_type)
    return (
        F.when(json_type(value) == "number", rounded)
        .when(
            text.startswith(_NUMBER_MARKER),
            _round_numeric_literal(F.replace(text, F.lit(_NUMBER_MARKER)), data_type),
        )
        .otherwise(parse_integer(text, data_type))
    )


def _round_numeric_literal(literal: Column, data_type: str) -> Column:
    # Check the approximate magnitude first to avoid decimal arithmetic on extreme exponents.
    magnitude = F.abs(literal.try_cast("double"))
    rounded = literal.try_cast("decimal(20,0)").try_cast(data_type)
    return F.when(magnitude < 0.1, F.lit(0).cast(data_type)).when(
        magnitude < 1e20, rounded
    )
