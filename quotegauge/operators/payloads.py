"""Serialize quotes to and from JSON payloads. Malformed payloads never raise an error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, to_json, when
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from quotegauge.functions import json_text
from quotegauge.operators.computed import with_computed_columns
from quotegauge.schemas import PRICE_COLUMNS, QUOTE_SCHEMA, WIRE_QUOTE_SCHEMA

_WIRE_FIELDS = dict(zip(QUOTE_SCHEMA.names, WIRE_QUOTE_SCHEMA.fields))

# A price token is a number, or NaN or infinity as the encoder writes them, quoted or unquoted.
_PRICE_TOKEN = rf'\A(?:-?\d.*|["{json_text.STRING_PREFIX}](?:NaN|-?Infinity)"?)\z'


def quote_to_json(*leading_columns: str) -> Column:
    """Serialize ``leading_columns`` and a quote's ten fields as one JSON line, keeping nulls."""
    fields = [col(name).alias(field.name) for name, field in _WIRE_FIELDS.items()]
    return to_json(struct(*leading_columns, *fields), {"ignoreNullFields": "false"})


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Encode each quote as a binary ``msg_value``, without validation."""
    return quotes.select(quote_to_json().cast("binary").alias("msg_value"))


def _resolve_duplicate_key(
    quote: Column, members: Column, field: StructField
) -> Column:
    """Return the field's value, or null if the last occurrence of its key has the wrong type.

    ``from_json`` alone would fall back on an earlier occurrence of the key.
    """
    value = quote[field.name]
    if isinstance(field.dataType, StringType):
        return value
    token = json_text.get_member_token(
        members, lit(json_text.STRING_PREFIX + field.name)
    )
    if isinstance(field.dataType, DoubleType):
        matches_type = token.rlike(_PRICE_TOKEN)
    elif isinstance(field.dataType, ArrayType):
        matches_type = token.startswith("[")
    else:
        matches_type = token.try_cast(field.dataType).isNotNull()
    return when(members.isNull() | matches_type, value)


def parse_records(
    records: DataFrame, columns: Sequence[str] = QUOTE_SCHEMA.names
) -> DataFrame:
    """Add the parsed quote ``columns``, ``ts_ns`` and any rejection ``reason`` to every record.

    The reasons are ``empty``, ``malformed`` (not a complete UTF-8 JSON object) and ``no_time``.
    A missing or wrongly typed field is null and leaves the others intact. Payloads are parsed once,
    for the requested fields only; the few flagged as possibly corrupt get a second, stricter parse.
    """
    fields = {name: _WIRE_FIELDS[name] for name in (*columns, "ts_ns")}
    # Store each step in a column, because an expression is regenerated and re-evaluated per use.
    text, parsed, quote, members = map(col, ("_text", "_parsed", "_quote", "_members"))
    needs_reparse = parsed["flaw"].isNotNull()
    for name in filter(fields.__contains__, PRICE_COLUMNS):
        # Spark accepts more spellings of infinity than the encoder writes.
        needs_reparse |= F.abs(quote[name]).eqNullSafe(math.inf)
    parsed_df = (
        records.withColumn("_text", json_text.decode_utf8(col("msg_value")))
        .withColumn(
            "_parsed", json_text.parse_envelope(text, StructType(list(fields.values())))
        )
        .withColumn("_quote", json_text.get_envelope_value(parsed))
        .withColumn("_flawed", needs_reparse)
        .withColumn("_closer", when(col("_flawed"), json_text.parse_members(text)))
        .withColumn("_members", json_text.get_members(col("_closer")))
        .withColumn("_quote", when(~col("_flawed") | members.isNotNull(), quote))
    )
    values = {
        name: _resolve_duplicate_key(quote, members, field)
        for name, field in fields.items()
    }
    reason = (
        when(col("ts_ns").isNotNull(), lit(None))
        .when(col("_is_object"), "no_time")
        .when(octet_length("msg_value") > 0, "malformed")
        .otherwise("empty")
    )
    decoded = with_computed_columns(
        parsed_df, {**values, "_is_object": quote.isNotNull()}
    )
    return decoded.select(*records.columns, *fields, reason.alias("reason"))


def decode_quotes(
    records: DataFrame, columns: Sequence[str] = QUOTE_SCHEMA.names
) -> DataFrame:
    """Decode ``columns`` and ``ts_ns``, keeping only JSON objects that have a timestamp."""
    decoded = parse_records(records, columns).filter(col("ts_ns").isNotNull())
    return decoded.select(*dict.fromkeys((*columns, "ts_ns")))
