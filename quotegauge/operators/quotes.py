"""Filter and deduplicate quotes, add their event time and route them to subscriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from quotegauge.functions.clock import add_seconds, nanos_to_timestamp
from quotegauge.functions.prices import is_tradable
from quotegauge.operators.lookup import lookup_join
from quotegauge.schemas import FEED_QUOTE_SCHEMA, QUOTE_SCHEMA

# Columns that identify duplicate quotes. ``ts_ns`` comes first because it decides most comparisons.
QUOTE_DEDUP_KEY = ("ts_ns", *(name for name in QUOTE_SCHEMA.names if name != "ts_ns"))


def filter_symbols(quotes: DataFrame, symbols: str | Sequence[str]) -> DataFrame:
    """Keep quotes for the given symbols. Matching is case- and whitespace-sensitive."""
    symbol_list = [symbols] if isinstance(symbols, str) else list(symbols)
    return quotes.filter(col("symbol").isin(symbol_list))


def filter_identified(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null symbol and timestamp, regardless of their prices."""
    return quotes.filter(col("symbol").isNotNull() & col("ts_ns").isNotNull())


def filter_tradable(quotes: DataFrame) -> DataFrame:
    """Keep quotes that have a symbol, a timestamp and finite prices with ``0 < bid <= ask``."""
    return filter_identified(quotes).filter(is_tradable())


def with_event_time(
    quotes: DataFrame, lateness_seconds: int | None = None, shift_seconds: int = 0
) -> DataFrame:
    """Add ``event_time`` as ``ts_ns`` plus ``shift_seconds``, dropping quotes with no timestamp.

    On a stream, ``lateness_seconds`` sets a watermark: windows further behind the latest quote
    are closed and their state is evicted. Without it, late quotes are never dropped.
    """
    timestamped = quotes.filter(col("ts_ns").isNotNull())
    timestamped = timestamped.withColumn(
        "event_time", add_seconds(nanos_to_timestamp("ts_ns"), shift_seconds)
    )
    if lateness_seconds is None:
        return timestamped
    return timestamped.withWatermark("event_time", f"{lateness_seconds} seconds")


def is_future_dated(arrival_col: str, max_lead_seconds: int) -> Column:
    """Check whether a quote's timestamp is more than ``max_lead_seconds`` after ``arrival_col``.

    One such quote would advance a watermark past subsequent quotes. Null timestamps yield false.
    """
    exceeds_max_lead = nanos_to_timestamp("ts_ns") > add_seconds(
        arrival_col, max_lead_seconds
    )
    return coalesce(exceeds_max_lead, lit(False))


def route_to_subscriptions(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join quotes by symbol to every subscription active at event time, adding ``measurement``."""
    event_time = nanos_to_timestamp("ts_ns")
    is_before_stop = col("stopped_at").isNull() | (event_time < col("stopped_at"))
    routed = lookup_join(quotes, subscriptions, "symbol", salt_by="ts_ns")
    return routed.filter((col("started_at") <= event_time) & is_before_stop).drop(
        "started_at", "stopped_at"
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the first received copy of each quote, adding ``n_copies`` and ``last_received_at``."""
    deduplicated = quotes.groupBy(*QUOTE_DEDUP_KEY).agg(
        F.min(struct("received_at", "quote_id")).alias("first"),
        count("*").alias("n_copies"),
        F.max("received_at").alias("last_received_at"),
    )
    return deduplicated.select("*", "first.*").select(
        *FEED_QUOTE_SCHEMA.names, "n_copies", "last_received_at"
    )
