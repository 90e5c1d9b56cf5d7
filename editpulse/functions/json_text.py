"""Strict parsing of untrusted JSON text with Spark's built-in parser."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from editpulse.schemas import STRING, record

_STANDARD_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM_FIELD = "_seal"
_CHECKSUM_SCHEMA = record(**{_CHECKSUM_FIELD: STRING})

_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"


class _ChecksummedJson:
    """Wraps text in a JSON array whose second element holds a checksum of that text.

    `from_json` alone stops at an object's closing brace and ignores trailing content. The parser
    only reaches the checksum if the text is exactly one JSON value.
    """

    def __init__(self, text: Column, mark: str = "") -> None:
        body = try_validate_utf8(text.cast("string"))
        if mark:
            body = regexp_replace(body, _STRING_LITERAL, f'"{mark}$1')
        self._hash = xxhash64(text).cast("string")
        self._array = concat(
            lit("["), body, lit(f',{{"{_CHECKSUM_FIELD}":"'), self._hash, lit('"}]')
        )

    def parse(self, element_type: StructType | MapType) -> Column:
        return from_json(self._array, ArrayType(element_type), _STANDARD_JSON_ONLY)

    def is_intact(self, items: Column) -> Column:
        return get(items, 1)[_CHECKSUM_FIELD] == self._hash


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` if it is exactly one well-formed UTF-8 JSON object; otherwise return null.

    A field of the wrong type becomes null without affecting the other fields.

    The result is a one-row generator, to be used on its own in `select` or `withColumn`. Catalyst
    does not push filters through a generator, so each row is parsed once regardless of how many
    fields are filtered on.
    """
    wrapped = _ChecksummedJson(text)

    def extract_if_valid(items: Column) -> Column:
        # The parser also skips syntax errors inside a declared field, leaving it null. Reparse
        # rows containing nulls with the checksum-only schema, so no field can mask an error.
        is_complete = reduce(
            and_, (get(items, 0)[name].isNotNull() for name in schema.names)
        )
        is_valid = is_complete | wrapped.is_intact(wrapped.parse(_CHECKSUM_SCHEMA))
        return when(wrapped.is_intact(items) & is_valid, get(items, 0))

    return explode(
        transform(
            array(wrapped.parse(record(schema, _CHECKSUM_SCHEMA))), extract_if_valid
        )
    )


def parse_json_tokens(text: Column) -> Column:
    """Parse a JSON object of unknown schema into a map for `extract_json_fields`.

    Usage and null handling match `parse_json_object`. Every string literal is first prefixed with
    a marker, so that `"1"` and `1` stay distinguishable once both are read as strings.
    """
    wrapped = _ChecksummedJson(text, mark=_STRING_MARKER)

    def extract_if_valid(items: Column) -> Column:
        return when(wrapped.is_intact(items), get(items, 0))

    return explode(
        transform(array(wrapped.parse(MapType(STRING, STRING))), extract_if_valid)
    )


def extract_json_fields(tokens: Column) -> Column:
    """Return the top-level fields of a `parse_json_tokens` result as an array.

    For duplicate keys, only the last occurrence is kept.
    """
    fields = map_entries(tokens)
    names = map_keys(tokens)
    size = F.size(tokens)

    def is_last_occurrence(field: Column, position: Column) -> Column:
        return array_position(reverse(names), field["key"]) == size - position

    has_duplicates = F.size(array_distinct(names)) < size
    return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(fields)


def get_field_name_and_kind(field: Column) -> tuple[Column, Column]:
    """Return the `field_name` and `json_kind` columns for an `extract_json_fields` entry."""
    name = substr(field["key"], lit(len(_STRING_MARKER) + 1))
    token = field["value"]
    kind = (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"^-?\d+$"), "integer")
        .otherwise("number")
    )
    return name.alias("field_name"), kind.alias("json_kind")
