"""Spread distributions: exact percentiles, histograms and day-over-day shifts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode_outer,
    floor,
    lag,
    least,
    lit,
)

from quotegauge.functions.clock import nanos_to_utc_date
from quotegauge.functions.prices import (
    TICKS_PER_CENT,
    TICKS_PER_DOLLAR,
    spread,
    spread_ticks,
)
from quotegauge.operators.ordering import Ordering, total_before
from quotegauge.operators.quantiles import (
    group_size,
    interpolated_quantile,
    compute_value_ranks,
)
from quotegauge.operators.quotes import filter_tradable
from quotegauge.session import truncate_lineage

DAILY_PERCENTILES = (25, 50, 75, 95, 99)

_SYMBOL_DATE_KEY = ["symbol", "quote_date"]
_MAX_BINNED_PRICE = 1e9


def compute_daily_percentiles(
    quotes: DataFrame, percents: Sequence[int] = DAILY_PERCENTILES
) -> DataFrame:
    """Compute exact, linearly interpolated spread percentiles per symbol and UTC date."""
    spreads = filter_tradable(quotes).select(
        "symbol",
        nanos_to_utc_date("ts_ns").alias("quote_date"),
        spread().alias("spread"),
    )
    percentiles = [
        interpolated_quantile("spread", percent / 100).alias(f"p{percent}_spread")
        for percent in percents
    ]
    by_day = compute_value_ranks(spreads, _SYMBOL_DATE_KEY, "spread").groupBy(
        *_SYMBOL_DATE_KEY
    )
    return by_day.agg(group_size().alias("n_quotes"), *percentiles)


def compute_cent_histogram(quotes: DataFrame) -> DataFrame:
    """Count each symbol's quotes per one-cent spread bin. Crossed quotes fall in negative bins."""
    bid, ask = col("bid_price"), col("ask_price")
    has_valid_prices = (
        (bid > 0) & (bid < _MAX_BINNED_PRICE) & (ask > 0) & (ask < _MAX_BINNED_PRICE)
    )
    cents = floor(spread_ticks() / TICKS_PER_CENT).alias("spread_cents")
    binned = quotes.filter(col("symbol").isNotNull() & has_valid_prices).select(
        "symbol", cents
    )
    return compute_value_ranks(binned, ["symbol"], "spread_cents").select(
        "symbol",
        "spread_cents",
        col("n_equal").alias("n_quotes"),
        (col("n_equal") / col("n_group")).alias("share"),
        ((col("n_below") + col("n_equal")) / col("n_group")).alias("cumulative_share"),
    )


def aggregate_spreads_by_condition(quotes: DataFrame) -> DataFrame:
    """Compute the mean and median spread per symbol and condition code.

    A quote counts once for each of its distinct codes, or under a null code if it has none.
    """
    tradable = filter_tradable(quotes)
    code = explode_outer(array_except("conditions", array(lit(None).cast("string"))))
    exploded = tradable.select(
        "symbol", code.alias("condition_code"), spread().alias("spread")
    )
    keys = ["symbol", "condition_code"]
    condition_stats = (
        compute_value_ranks(exploded, keys, "spread")
        .groupBy(*keys)
        .agg(
            group_size().alias("n_quotes"),
            (F.sum(col("spread") * col("n_equal")) / group_size()).alias("avg_spread"),
            interpolated_quantile("spread", 0.5).alias("median_spread"),
        )
    )
    symbol_counts = tradable.groupBy("symbol").agg(count("*").alias("n_symbol"))
    share = (col("n_quotes") / col("n_symbol")).alias("share")
    joined = condition_stats.join(symbol_counts, "symbol")
    return joined.select(*keys, "n_quotes", share, "avg_spread", "median_spread")


def compute_daily_shift(quotes: DataFrame) -> DataFrame:
    """Measure the shift in each symbol's spread distribution since its previous quoted date.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic, computed from the two days'
    per-tick counts rather than from individual quotes.
    """
    ticks = filter_tradable(quotes).select(
        "symbol",
        nanos_to_utc_date("ts_ns").alias("quote_date"),
        spread_ticks().alias("ticks"),
    )
    ranks = truncate_lineage(compute_value_ranks(ticks, _SYMBOL_DATE_KEY, "ticks"))
    median = interpolated_quantile("ticks", 0.5) / TICKS_PER_DOLLAR
    # This window runs over only one row per symbol and day.
    date_window = Window.partitionBy("symbol").orderBy("quote_date")
    daily_stats = (
        ranks.groupBy(*_SYMBOL_DATE_KEY)
        .agg(group_size().alias("n_quotes"), median.alias("median_spread"))
        .select(
            *_SYMBOL_DATE_KEY,
            lag("quote_date").over(date_window).alias("prev_date"),
            "n_quotes",
            lag("n_quotes").over(date_window).alias("prev_quotes"),
            "median_spread",
            lag("median_spread").over(date_window).alias("prev_median_spread"),
        )
        .filter(col("prev_date").isNotNull())
    )

    # Subtract the previous date's share at each tick, so the running sum is the CDF difference.
    shares = ranks.withColumn("share", col("n_equal") / col("n_group"))
    current_shares = shares.select(*_SYMBOL_DATE_KEY, "ticks", "share")
    negated_prev_shares = (
        shares.withColumnRenamed("quote_date", "prev_date")
        .join(
            daily_stats.select(*_SYMBOL_DATE_KEY, "prev_date"), ["symbol", "prev_date"]
        )
        .select(*_SYMBOL_DATE_KEY, "ticks", -col("share"))
    )
    pmf_diffs = truncate_lineage(
        current_shares.union(negated_prev_shares)
        .groupBy(*_SYMBOL_DATE_KEY, "ticks")
        .agg(F.sum("share").alias("step"))
    )
    cdf_diffs = Ordering.of(pmf_diffs, _SYMBOL_DATE_KEY, ["ticks"]).annotate(
        pmf_diffs, gap=total_before("step")
    )
    ks_distance = least(F.max(F.abs("gap")), lit(1.0)).alias("ks_distance")
    return daily_stats.join(
        cdf_diffs.groupBy(*_SYMBOL_DATE_KEY).agg(ks_distance), _SYMBOL_DATE_KEY
    )
