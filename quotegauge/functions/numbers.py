"""Numeric helpers for exact 64-bit integer arithmetic and safe NaN handling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rint, when


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide using integer arithmetic. Doubles would lose nanosecond precision."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite; null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even in floating point, avoiding ``round``'s per-row decimal allocation."""
    return rint(as_column(value) * 10**decimals) / 10**decimals


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
