"""Live tables for dashboards. Each is one streaming aggregate, upserted after every batch.

Map-side aggregation reduces a hot symbol to a few partial rows before it reaches the state store.
``lateness_seconds`` sets the watermark that bounds a job's state; without it, arbitrarily late
quotes are included.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotegauge import defaults
from quotegauge.functions.clock import nanos_to_period
from quotegauge.functions.numbers import finite_or_null, is_finite
from quotegauge.functions.prices import spread
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.payloads import decode_quotes
from quotegauge.operators.quantiles import compute_medians
from quotegauge.operators.quotes import (
    filter_identified,
    route_to_subscriptions,
    filter_symbols,
    filter_tradable,
    with_event_time,
)
from quotegauge.operators.versions import filter_time_range
from quotegauge.schemas import PRICE_COLUMNS
from quotegauge.session import truncate_lineage
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.sources.topics import Topic
from quotegauge.streaming.launch import start_upsert_query

LATEST_QUOTES = StoreLayout(
    "symbol string, quote_id bigint, ts_ns bigint, bid_price double, bid_size int, "
    "ask_price double, ask_size int, spread double, n_quotes bigint",
    ("symbol",),
)
SLIDING_AVERAGES = StoreLayout(
    "symbol string, window_start timestamp, smoothed_spread double, n_seconds bigint, "
    "n_quotes bigint",
    ("symbol", "window_start"),
    "window_start",
)
FEED_COMPARISON = StoreLayout(
    "window_start timestamp, seen_in string, feed_size bigint, topic_size bigint, "
    "feed_spread double, topic_spread double",
    ("window_start",),
    "window_start",
)
SPREAD_RATIOS = StoreLayout(
    "measurement string, minute_start timestamp, n_quotes bigint, live_spread double, "
    "usual_spread double, spread_ratio double",
    ("measurement", "minute_start"),
    "minute_start",
)


def start_latest_quotes(
    feed: DataFrame, store: Store, progress: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest tradable quote into ``LATEST_QUOTES``.

    A late-arriving quote never overwrites a newer one.
    """
    quote = struct(
        "ts_ns", "quote_id", "bid_price", "bid_size", "ask_price", "ask_size"
    )
    latest_quotes = (
        filter_tradable(feed)
        .groupBy("symbol")
        .agg(F.max(quote).alias("quote"), count("*").alias("n_quotes"))
        .select("symbol", "quote.*", "n_quotes")
        .withColumn("spread", spread())
    )
    return start_upsert_query(latest_quotes, store, progress, every)


def start_sliding_average(
    feed: DataFrame,
    store: Store,
    progress: str,
    period_seconds: int = defaults.SMOOTHING_SECONDS,
    slide_seconds: int = 5,
    lateness_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the mean of per-second spreads by symbol and sliding window into ``SLIDING_AVERAGES``.

    Spark can't chain two aggregations and still update them for late quotes. Each window's state
    therefore holds one running mean per second, and the outer mean is computed as a projection.
    """
    quotes = with_event_time(
        filter_identified(feed).filter(is_finite(spread())), lateness_seconds
    )
    slotted_quotes = quotes.select(
        "symbol",
        "event_time",
        spread().alias("spread"),
        pmod(nanos_to_period("ts_ns"), lit(period_seconds)).alias("slot"),
    )
    slots = range(period_seconds)
    slot_means = [avg(when(col("slot") == slot, col("spread"))) for slot in slots]
    sum_of_means = reduce(
        operator.add, [coalesce(mean, lit(0.0)) for mean in slot_means]
    )
    n_seconds = reduce(
        operator.add, [mean.isNotNull().cast("long") for mean in slot_means]
    )
    window = F.window(
        "event_time", f"{period_seconds} seconds", f"{slide_seconds} seconds"
    )
    averages = slotted_quotes.groupBy("symbol", window).agg(
        (sum_of_means / n_seconds).alias("smoothed_spread"),
        n_seconds.alias("n_seconds"),
        count("*").alias("n_quotes"),
    )
    output_df = averages.withColumn("window_start", col("window.start"))
    return start_upsert_query(output_df, store, progress, every)


def start_feed_comparison(
    feed: DataFrame,
    topic: Topic,
    symbol: str,
    store: Store,
    progress: str,
    lateness_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a symbol's per-second quote count and mean spread by source into ``FEED_COMPARISON``.

    The feed and topic streams are unioned rather than joined, so the state holds one row per second
    instead of every quote, and a second present in only one source is emitted immediately.
    """
    topic_quotes = decode_quotes(
        topic.subscribe(feed.sparkSession), ("symbol", *PRICE_COLUMNS)
    )
    source_dfs, agg_exprs = [], []
    for source, quotes in {"feed": feed, "topic": topic_quotes}.items():
        symbol_quotes = with_event_time(
            filter_symbols(quotes, symbol), lateness_seconds
        )
        source_dfs.append(
            symbol_quotes.select(
                "event_time", *PRICE_COLUMNS, lit(source).alias("side")
            )
        )
        is_from_source = col("side") == source
        agg_exprs.append(count_if(is_from_source).alias(f"{source}_size"))
        agg_exprs.append(
            avg(when(is_from_source, finite_or_null(spread()))).alias(
                f"{source}_spread"
            )
        )
    grouped_by_second = reduce(DataFrame.union, source_dfs).groupBy(
        F.window("event_time", "1 second")
    )
    seen_in = (
        when(col("topic_size") == 0, "feed")
        .when(col("feed_size") == 0, "topic")
        .otherwise("both")
    )
    derived_columns = {"window_start": col("window.start"), "seen_in": seen_in}
    return start_upsert_query(
        grouped_by_second.agg(*agg_exprs).withColumns(derived_columns),
        store,
        progress,
        every,
    )


def compute_baseline_spreads(points: DataFrame, until: datetime) -> DataFrame:
    """Return each measurement's exact median of the finite mean spreads before ``until``."""
    history = filter_time_range(points, None, until).filter(is_finite("avg_spread"))
    return compute_medians(history, ["measurement"], "avg_spread", "usual_spread")


def start_spread_ratios(
    feed: DataFrame,
    subscriptions: DataFrame,
    baselines: DataFrame,
    store: Store,
    progress: str,
    lateness_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each subscription's per-minute live-to-baseline spread ratio into ``SPREAD_RATIOS``.

    ``baselines``, from :func:`compute_baseline_spreads`, is materialized once at startup rather
    than recomputed for every batch.
    """
    quotes = filter_tradable(feed).select("symbol", "ts_ns", *PRICE_COLUMNS)
    minute_stats = (
        with_event_time(route_to_subscriptions(quotes, subscriptions), lateness_seconds)
        .groupBy("measurement", F.window("event_time", "1 minute"))
        .agg(count("*").alias("n_quotes"), avg(spread()).alias("live_spread"))
        .withColumn("minute_start", col("window.start"))
    )
    joined_df = lookup_join(
        minute_stats,
        truncate_lineage(baselines),
        "measurement",
        "left",
        salt_by="window",
    )
    ratio = when(col("usual_spread") > 0, col("live_spread") / col("usual_spread"))
    return start_upsert_query(
        joined_df.withColumn("spread_ratio", ratio), store, progress, every
    )
