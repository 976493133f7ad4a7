"""Strict JSON parsing that rejects malformed payloads instead of parsing them partially."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    transform_values,
    try_validate_utf8,
    when,
)

_CORRUPT_RECORD_COLUMN = "trouble"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Matches a bracket, a brace, a comma, or the text between two such delimiters.
_STRUCTURE = rf'(?:{_STRING_LITERAL}|[^"\[\]{{}},]++)++|[\[\]{{}},]'


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON object or array of ``data_type``; return null for any other input.

    A field of the wrong type becomes null without affecting the others. Plain ``from_json``
    ignores trailing text and returns a struct of nulls for a malformed object. Wrapping the input
    as the first element of a two-element array detects both cases in a single parse.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        # Spark recovers from some syntax errors the same way as from type mismatches, so run a
        # separate syntax check on the few records it flags as corrupt.
        corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
        well_formed = (
            corrupt_record.isNull() | json_object_keys(corrupt_record).isNotNull()
        )
        return when((size(parsed["pair"]) == 2) & well_formed, get(parsed["pair"], 0))

    wrapped = concat(lit('{"pair":['), text, lit(",null]}"))
    parsed = from_json(
        wrapped,
        f"pair array<{data_type}>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so from_json is evaluated only once.
    return get(transform(array(parsed), unwrap_if_valid), 0)


def _add_string_markers(text: Column) -> Column:
    """Prefix JSON strings with a marker so ``"1"`` and ``1`` differ when parsed as strings."""
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')


def _strip_string_markers(text: Column) -> Column:
    return regexp_replace(
        text, _STRING_LITERAL.replace('"', f'"{_STRING_MARKER}', 1), '"$1"'
    )


def _field_name_pattern(field_names: Iterable[str]) -> str:
    """Build a regex matching any of the field names and its colon, allowing Unicode escapes."""
    patterns = (
        "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in n)
        for n in field_names
    )
    return rf'"(?:{"|".join(patterns)})"\s*+:'


def quote_json_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote the numeric values of the given JSON fields to preserve their exact text.

    Otherwise Spark converts decimals to double first, even when the schema specifies a string.
    """
    return regexp_replace(
        text, rf"({_field_name_pattern(field_names)}\s*+)({_NUMBER})", '$1"$2"'
    )


def drop_json_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Drop the given top-level fields from a JSON object; return null for any other input.

    The object is split on top-level commas, so the remaining fields are preserved verbatim.
    """
    raw_bytes = text.cast("binary")
    drop_pattern = rf"\A\s*+{_field_name_pattern(field_names)}"

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = state["depth"]
        end = state["end"] + octet_length(token)
        is_boundary = (2 * depth + depth_delta == 1) | ((depth == 1) & (token == ","))
        offsets = when(is_boundary, array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return struct(
            (depth + depth_delta).alias("depth"),
            end.alias("end"),
            offsets.alias("cuts"),
        )

    def split_fields(state: Column) -> Column:
        def extract_field(offset: Column, index: Column) -> Column:
            return substr(
                raw_bytes, offset + 1, get(state["cuts"], index + 1) - offset - 1
            ).cast("string")

        return transform(state["cuts"], extract_field)

    empty_offsets = array().cast("array<int>").alias("cuts")
    initial_state = struct(lit(0).alias("depth"), lit(0).alias("end"), empty_offsets)
    fields = aggregate(
        regexp_extract_all(text, lit(_STRUCTURE), 0),
        initial_state,
        scan_token,
        split_fields,
    )
    remaining_fields = array_join(
        F.filter(fields, lambda field: ~field.rlike(drop_pattern)), ","
    )
    is_object = parse_json(text, "struct<any: string>").isNotNull()
    return when(is_object, concat(lit("{"), remaining_fields, lit("}")))


def parse_list(text: Column, path: str, item_type: str) -> Column:
    """Parse the array of objects at a dotted ``path`` in a JSON object; return null if absent.

    Non-object items become null. Such an item makes Spark parse the entire typed array as null,
    so the rare arrays containing one are reparsed item by item.
    """

    def parse_items(source: Column, element_type: str, key_prefix: str = "") -> Column:
        keys = [key_prefix + name for name in path.split(".")]
        schema = f"array<{element_type}>"
        for key in reversed(keys):
            schema = f"struct<{key}: {schema}>"
        return reduce(operator.getitem, keys, parse_json(source, schema))

    marked_items = parse_items(_add_string_markers(text), "string", _STRING_MARKER)
    fallback_items = transform(
        marked_items, lambda item: parse_json(_strip_string_markers(item), item_type)
    )
    return coalesce(parse_items(text, item_type), fallback_items)


def json_strings(text: Column) -> Column:
    """Return the distinct non-empty strings in a JSON array, or null if it is not a valid array."""
    marked_strings = F.filter(
        parse_json(_add_string_markers(text), "array<string>"),
        lambda s: s.startswith(_STRING_MARKER),
    )
    strings = transform(marked_strings, lambda item: substr(item, lit(2)))
    return array_remove(array_distinct(strings), "")


def object_shape(text: Column) -> Column:
    """Return a signature of a JSON object's field names and types, or null for other input.

    Each entry holds a field name and the first character of its value, taken after prefixing all
    strings (including names) with the string marker.
    """
    fields = parse_json(_add_string_markers(text), "map<string,string>")
    return map_entries(
        transform_values(fields, lambda _, value: substring(value, 1, 1))
    )


def shape_fields(shape: Column) -> Column:
    """Return ``(field, json_type)`` for the last occurrence of each key in an ``object_shape``."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return index == size(shape) - array_position(
            reverse(shape["key"]), entry["key"]
        )

    def describe_field(entry: Column) -> Column:
        first_char = entry["value"]
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("field"), json_type.alias("json_type"))

    return transform(F.filter(shape, is_last_occurrence), describe_field)
