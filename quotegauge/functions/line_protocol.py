"""Format and parse points as line protocol: ``measurement name=value,... epoch_nanoseconds``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from quotegauge.functions.clock import timestamp_to_nanos
from quotegauge.functions.numbers import finite_or_null, is_finite
from quotegauge.schemas import SPREAD_METRICS

# Line syntax patterns. Commas and spaces in a measurement name are escaped with a backslash.
_UNESCAPED_SPACE = r"(?<!\\) "
_NEEDS_ESCAPE = r"([, ])"
_ESCAPED = r"\\([, ])"
_FIELD_LIST = r"\A[^=,]++=[^,]*+(?:,[^=,]++=[^,]*+)*+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A([+-]?\d++)\z"
_COUNT = r"\A([+-]?\d++)i\z"


def _format_number(value: Column, decimals: int | None) -> Column:
    if decimals is None:
        return value.cast("string")
    # A decimal cast rounds half away from zero and avoids negative zero, but fits only 38 digits.
    fixed_point = value.try_cast(f"decimal(38, {decimals})").cast("string")
    return coalesce(fixed_point, format_string(f"%.{decimals}f", value))


def format_point_line(decimals: int | None = None) -> Column:
    """Format a point as line protocol, or return null if its timestamp is out of range.

    Null and non-finite spreads are omitted. The rest use full precision, or exactly ``decimals``
    (at most six) decimal places. Line breaks in the measurement are backslash-escaped and are not
    unescaped when read back.
    """
    spread_fields = [
        when(
            is_finite(metric),
            concat(lit(f"{metric}="), _format_number(col(metric), decimals)),
        )
        for metric in SPREAD_METRICS
    ]
    count_field = concat(
        lit("sample_size="), col("sample_size").cast("string"), lit("i")
    )
    measurement = regexp_replace("measurement", _NEEDS_ESCAPE, r"\\$1")
    for line_break, escaped in {"\n": r"\n", "\r": r"\r"}.items():
        measurement = replace(measurement, lit(line_break), lit(escaped))
    time_ns = timestamp_to_nanos("point_time").cast("string")
    return concat(
        measurement,
        lit(" "),
        concat_ws(",", *spread_fields, count_field),
        lit(" "),
        time_ns,
    )


def split_line(line: Column) -> Column:
    """Split a line on unescaped spaces. A valid line has three parts."""
    return split(line, _UNESCAPED_SPACE)


def unescape_measurement(measurement: Column) -> Column:
    """Unescape commas and spaces in a measurement name."""
    return regexp_replace(measurement, _ESCAPED, "$1")


def is_field_list(fields: Column) -> Column:
    """Check whether the text is a comma-separated list of ``name=value`` pairs."""
    return fields.rlike(_FIELD_LIST)


def extract_field_values(fields: Column, name: str) -> Column:
    """Extract all values for ``name`` from the field list, as strings."""
    return regexp_extract_all(concat(lit(","), fields), lit(f",{name}=([^,]*)"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, returning null if invalid or non-finite."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer with an ``i`` suffix, returning null if invalid."""
    return regexp_extract(text, _COUNT, 1).try_cast("long")
