"""Per-quote metrics derived from the price and size columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, log, rint, try_divide, when

# The minimum tick size is $0.0001.
TICKS_PER_DOLLAR = 10_000
TICKS_PER_CENT = 100


def spread() -> Column:
    """Return ask minus bid, signed and unrounded, or null if either price is null."""
    return col("ask_price") - col("bid_price")


def spread_ticks() -> Column:
    """Return the spread rounded to whole ticks to remove floating-point noise."""
    return rint(spread() * TICKS_PER_DOLLAR)


def mid_price() -> Column:
    """Return the mean of the bid and ask prices."""
    return (col("bid_price") + col("ask_price")) / 2


def spread_bps() -> Column:
    """Return the spread in basis points of the mid price."""
    return try_divide(20_000 * spread(), col("ask_price") + col("bid_price"))


def spread_level() -> Column:
    """Return the relative spread, log-scaled so one placeholder price can't dominate a mean."""
    return log(1 + spread_bps())


def has_sizes() -> Column:
    """Check whether the bid and ask sizes are both positive."""
    return (col("bid_size") > 0) & (col("ask_size") > 0)


def depth() -> Column:
    """Return the combined bid and ask size in lots, or null unless both are positive."""
    return when(has_sizes(), col("bid_size").cast("long") + col("ask_size"))


def is_valid_price(price_col: str) -> Column:
    """Check whether the price in ``price_col`` is finite and positive."""
    return (col(price_col) > 0) & (col(price_col) < math.inf)


def is_tradable() -> Column:
    """Check whether both prices are finite and positive and the quote is not crossed."""
    is_uncrossed = col("bid_price") <= col("ask_price")
    return is_valid_price("bid_price") & is_valid_price("ask_price") & is_uncrossed
