"""Point-in-time market state: prevailing quotes and the best prices across exchanges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    struct,
    try_add,
    try_multiply,
    when,
)

from quotegauge.functions.clock import (
    MINUTE,
    NANOS_PER_SECOND,
    nanos_to_period,
    period_start,
    utc_date,
)
from quotegauge.functions.prices import is_valid_price, spread
from quotegauge.operators.chunks import (
    CHUNK_COL,
    chunk_window,
    assign_chunks,
    is_primary_row,
)
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.ordering import Ordering, following, total_before
from quotegauge.operators.quotes import filter_identified, filter_tradable
from quotegauge.session import truncate_lineage, get_shuffle_partitions

_SNAPSHOTS_PER_PAGE = 1_000
_MINUTE_NANOS = MINUTE * NANOS_PER_SECOND


def build_minute_snapshots(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest quote, however old, as of the end of every minute with a quote.

    Active minutes are indexed, and a symbol's last quote in a minute is forward-filled up to the
    index of its next one. Cost scales with the output size, with no symbol-by-minute grid to scan.
    """
    quote = struct("ts_ns", "quote_id", "bid_price", "ask_price")
    closing_quotes = truncate_lineage(
        filter_tradable(quotes)
        .groupBy(nanos_to_period("ts_ns", MINUTE).alias("minute"), "symbol")
        .agg(F.max(quote).alias("quote"))
    )
    active_minutes = closing_quotes.select("minute").distinct()
    numbered = Ordering.of(closing_quotes, [], ["minute"]).annotate(
        active_minutes, number=total_before(lit(1))
    )
    minute_index = truncate_lineage(numbered.select("minute", "number"))

    quote_intervals = Ordering.of(closing_quotes, ["symbol"], ["minute"]).annotate(
        closing_quotes.join(minute_index, "minute"), replaced_at=following("number")
    )
    last_index = coalesce("replaced_at", lit(minute_index.count())) - 1
    # Explode long-lived quotes in pages so that per-task work does not grow with history length.
    page_starts = sequence(col("number"), last_index, lit(_SNAPSHOTS_PER_PAGE))
    page_indices = sequence(
        col("page"), least(col("page") + _SNAPSHOTS_PER_PAGE - 1, last_index)
    )
    forward_filled = (
        quote_intervals.withColumn("page", explode(page_starts))
        .repartition(get_shuffle_partitions(quotes.sparkSession), "symbol", "page")
        .select("symbol", "quote.*", explode(page_indices).alias("number"))
    )
    whole_minutes = col("minute") - nanos_to_period("ts_ns", MINUTE)
    remainder_ns = _MINUTE_NANOS - pmod("ts_ns", lit(_MINUTE_NANOS))
    age_ns = try_add(try_multiply(whole_minutes, lit(_MINUTE_NANOS)), remainder_ns)
    return lookup_join(forward_filled, minute_index, "number", salt_by="symbol").select(
        period_start(col("minute") + 1, MINUTE).alias("snapshot_time"),
        "symbol",
        "quote_id",
        "bid_price",
        "ask_price",
        spread().alias("spread"),
        age_ns.alias("age_ns"),
    )


def _build_quote_side(side: str, sign: int) -> Column:
    """Build a struct for one side of a quote, with ``cost`` signed so lower is always better."""
    return struct(
        lit(side).alias("side"),
        nullif(f"{side}_exchange", lit("")).alias("exchange"),
        when(is_valid_price(f"{side}_price"), sign * col(f"{side}_price")).alias(
            "cost"
        ),
    )


def compute_best_prices(quotes: DataFrame, lifetime_seconds: int = 15) -> DataFrame:
    """Compute the best bid and ask across exchanges for each symbol and second with a quote.

    Each exchange contributes its latest price within the last ``lifetime_seconds``; an invalid
    price withdraws the previous one. Ties are broken by exchange name, ascending.
    """
    second = col("second")
    venue_keys = ("symbol", "side", "exchange")
    latest_prices = (
        filter_identified(quotes)
        .select(
            "*",
            inline(array(_build_quote_side("bid", -1), _build_quote_side("ask", 1))),
        )
        .groupBy(nanos_to_period("ts_ns").alias("second"), *venue_keys)
        .agg(max_by("cost", struct("ts_ns", "quote_id")).alias("cost"))
        .withColumn("window_start", period_start(second))
    )
    expires_at = least(
        lead(second).over(chunk_window(venue_keys)), second + lifetime_seconds
    )
    # Price intervals are exploded to one row per second only after the last shuffle.
    price_intervals = (
        assign_chunks(latest_prices, back_seconds=lifetime_seconds, time="window_start")
        .repartition(get_shuffle_partitions(quotes.sparkSession), "symbol", CHUNK_COL)
        .withColumn("ends", expires_at)
    )
    # A row with no exchange or no valid price still marks its own second as having a quote.
    is_valid = col("exchange").isNotNull() & col("cost").isNotNull()
    covered_seconds = sequence(
        second, when(is_valid, col("ends") - 1).otherwise(second)
    )
    is_new_quote = is_primary_row() & (col("at") == second)

    def aggregate_best_price(side: str) -> Column:
        candidate = when(is_valid & (col("side") == side), struct("cost", "exchange"))
        return F.min(candidate).alias(side)

    return (
        price_intervals.withColumn("at", explode(covered_seconds))
        .groupBy("at", "symbol", CHUNK_COL)
        .agg(
            aggregate_best_price("bid"),
            aggregate_best_price("ask"),
            bool_or(is_new_quote).alias("has_quote"),
        )
        .filter("has_quote")
        .select(
            "symbol",
            period_start("at").alias("window_start"),
            (-col("bid.cost")).alias("best_bid"),
            col("bid.exchange").alias("best_bid_exchange"),
            col("ask.cost").alias("best_ask"),
            col("ask.exchange").alias("best_ask_exchange"),
            (col("ask.cost") + col("bid.cost")).alias("spread"),
        )
    )


def compute_best_price_shares(best_prices: DataFrame) -> DataFrame:
    """Compute each exchange's share of quoted seconds at the best price, per symbol, date and side.

    ``best_prices`` is the output of :func:`compute_best_prices`.
    """
    sides = [
        struct(lit(side).alias("side"), col(f"best_{side}_exchange").alias("exchange"))
        for side in ("bid", "ask")
    ]
    group_keys = ("symbol", "quote_date", "side")
    seconds_at_best = (
        best_prices.withColumns(
            {"quote_date": utc_date("window_start"), "sides": array(*sides)}
        )
        .select("symbol", "quote_date", inline("sides"))
        .filter(col("exchange").isNotNull())
        .groupBy(*group_keys, "exchange")
        .agg(count("*").alias("n_seconds"))
    )
    quoted_seconds = F.sum("n_seconds").over(Window.partitionBy(*group_keys))
    return seconds_at_best.withColumn("share", col("n_seconds") / quoted_seconds)
