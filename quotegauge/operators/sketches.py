"""Approximate aggregations using mergeable sketches, whose size is independent of quote volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from quotegauge.functions.clock import HOUR, truncate_timestamp, nanos_to_utc_date
from quotegauge.functions.prices import spread_bps
from quotegauge.operators.quotes import filter_tradable

# Gives a relative rank error of 1 / 1,000.
_QUANTILE_ACCURACY = 1_000
# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Bounds the count error at 3.5 / 4,000 of the hour's total quotes.
_MAX_TRACKED_SYMBOLS = 4_000


def estimate_percentiles(
    quotes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each symbol's relative spread over its full history."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(spread_bps(), quantiles, _QUANTILE_ACCURACY)
    percentile_cols = [
        estimates[index].alias(f"p{percentile}_bps")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        filter_tradable(quotes)
        .groupBy("symbol")
        .agg(count("*").alias("n_quotes"), *percentile_cols)
    )


def estimate_distinct_price_pairs(quotes: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of bid/ask pairs per symbol."""
    pair_sketch = hll_sketch_agg(xxhash64("bid_price", "ask_price"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        filter_tradable(quotes)
        .groupBy("symbol", nanos_to_utc_date("ts_ns").alias("quote_date"))
        .agg(count("*").alias("n_quotes"), pair_sketch.alias("pairs"))
    )
    # Merge one sketch per symbol and day to avoid rescanning earlier quotes.
    cumulative_sketch = hll_union_agg("pairs").over(
        Window.partitionBy("symbol").orderBy("quote_date")
    )
    return daily_sketches.select(
        "symbol",
        "quote_date",
        "n_quotes",
        hll_sketch_estimate("pairs").alias("day_pairs"),
        hll_sketch_estimate(cumulative_sketch).alias("pairs_to_date"),
    )


def estimate_busiest_symbols(quotes: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return the symbols with an estimated quote share of at least ``min_share`` per arrival hour."""
    # At most 1 / min_share symbols can qualify; double that to allow for estimation error.
    top_k = lit(int(2 / min_share))
    top_symbols = call_function(
        "approx_top_k", col("symbol"), top_k, lit(_MAX_TRACKED_SYMBOLS)
    )
    hourly_top_symbols = (
        quotes.filter(col("symbol").isNotNull())
        .groupBy(truncate_timestamp("received_at", HOUR).alias("hour_start"))
        .agg(top_symbols.alias("leaders"), count("*").alias("hour_quotes"))
    )
    candidates = hourly_top_symbols.select(
        "hour_start", inline("leaders").alias("symbol", "est_quotes"), "hour_quotes"
    )
    return candidates.filter(col("est_quotes") >= min_share * col("hour_quotes"))
