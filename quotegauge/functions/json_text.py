"""Strict parsing of JSON objects with ``from_json``.

On its own, ``from_json`` ignores trailing content and can't distinguish ``"10"`` from ``10``
unless the key is declared in a schema. These expressions handle both cases inside the JVM.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flaw"}

# Prepended to every string literal so strings stay identifiable when members are parsed as text.
STRING_PREFIX = "s"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Matches unquoted spellings of infinity that only Spark's parser accepts as numbers.
_UNQUOTED_NONSTANDARD_INFINITY = (
    r'(?s)\A(?:"(?:[^"\\]++|\\.)*+"|[^"I+]++|I(?!NF)|\+(?!I))*+[I+]'
)

# Key for both the envelope and its trailing sentinel object. Random so producers can't forge it.
_END_SENTINEL = f"seal_{secrets.token_hex(8)}"


def decode_utf8(payload: Column) -> Column:
    """Decode the payload to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_envelope(text: Column, value_type: StructType | MapType) -> Column:
    """Parse ``text`` wrapped in an array with an end sentinel, to detect trailing content.

    Extract the value with :func:`get_envelope_value`. The envelope's corrupt record field,
    ``flaw``, is set if any part of the text could not be converted.
    """
    if isinstance(value_type, StructType):
        value_type = StructType(list(value_type)).add(_END_SENTINEL, StringType())
    envelope_schema = (
        StructType().add(_END_SENTINEL, ArrayType(value_type)).add("flaw", StringType())
    )
    has_nonstandard_inf = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _UNQUOTED_NONSTANDARD_INFINITY
    )
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":"end"}}]}}')
    )
    return from_json(
        when(~has_nonstandard_inf, wrapped), envelope_schema, _JSON_OPTIONS
    )


def get_envelope_value(envelope: Column) -> Column:
    """Return the envelope's value, or null unless the input was exactly one JSON value."""
    values = envelope[_END_SENTINEL]
    is_single_value = (size(values) == 2) & get(values, 1)[_END_SENTINEL].isNotNull()
    return when(is_single_value, get(values, 0))


def parse_members(text: Column) -> Column:
    """Parse an object's top-level members as strings, in an envelope for :func:`get_members`."""
    prefixed = regexp_replace(text, _STRING_LITERAL, f'"{STRING_PREFIX}$1')
    return parse_envelope(prefixed, MapType(StringType(), StringType()))


def get_members(envelope: Column) -> Column:
    """Return ``(key, value)`` tokens in reverse order, or null if not a complete JSON object.

    Keys and string values start with ``STRING_PREFIX``. Duplicate keys are preserved.
    """
    return reverse(map_entries(get_envelope_value(envelope)))


def get_member_token(members: Column, key: Column) -> Column:
    """Return the value token for the last occurrence of the given prefixed key."""
    return get(members, array_position(members["key"], key).cast("int") - 1)["value"]


def token_type(token: Column) -> Column:
    """Return the JSON type of a member's token."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(STRING_PREFIX), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )
