"""Compare the cost of trading across symbols, venues and times of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    pmod,
    row_number,
    try_divide,
)

from quotegauge.functions.clock import (
    DAY,
    MINUTE,
    nanos_to_period,
    truncate_nanos,
    utc_date,
    nanos_to_utc_date,
)
from quotegauge.functions.prices import (
    TICKS_PER_DOLLAR,
    depth,
    is_tradable,
    spread,
    spread_bps,
    spread_ticks,
)
from quotegauge.operators.quotes import filter_tradable

_VENUE_COLUMNS = ("tape", "bid_exchange", "ask_exchange")


def rank_symbols_by_daily_spread(quotes: DataFrame) -> DataFrame:
    """Rank symbols per date by mean relative spread, tightest first, and report their depth."""
    depth_lots = depth().cast("double")
    daily_stats = (
        filter_tradable(quotes)
        .groupBy(nanos_to_utc_date("ts_ns").alias("quote_date"), "symbol")
        .agg(
            count("*").alias("n_quotes"),
            avg(spread_bps()).alias("avg_bps"),
            (F.sum(spread_bps() * depth_lots) / F.sum(depth_lots)).alias(
                "depth_weighted_bps"
            ),
            avg(depth_lots).alias("avg_depth"),
        )
    )
    # Window partitions are small: after aggregation, each date has one row per symbol.
    rank_window = Window.partitionBy("quote_date").orderBy(F.round("avg_bps", 6))
    return daily_stats.withColumn("tight_rank", F.rank().over(rank_window))


def compute_intraday_profile(quotes: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Average each symbol's relative spread by UTC time-of-day slot, weighting dates equally."""
    minute = pmod(nanos_to_period("ts_ns", MINUTE), lit(DAY // MINUTE))
    slot = (minute - minute % slot_minutes).cast("int").alias("slot_minute")
    daily_stats = (
        filter_tradable(quotes)
        .groupBy("symbol", slot, nanos_to_period("ts_ns", DAY))
        .agg(count("*").alias("n_quotes"), avg(spread_bps()).alias("avg_bps"))
    )
    slot_stats = daily_stats.groupBy("symbol", "slot_minute").agg(
        F.sum("n_quotes").alias("n_quotes"),
        count("*").alias("n_days"),
        avg("avg_bps").alias("avg_bps"),
    )
    # Each window partition is bounded by the number of slots in a day.
    baseline_bps = avg("avg_bps").over(Window.partitionBy("symbol"))
    return slot_stats.withColumn("relative_level", try_divide("avg_bps", baseline_bps))


def find_widest_spread_seconds(quotes: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` widest-spread seconds per symbol and date, earliest first on ties."""
    per_second_stats = (
        filter_tradable(quotes)
        .groupBy("symbol", truncate_nanos("ts_ns").alias("window_start"))
        .agg(
            (F.max(spread_ticks()) / TICKS_PER_DOLLAR).alias("max_spread"),
            count("*").alias("n_quotes"),
        )
        .withColumn("quote_date", utc_date("window_start"))
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its top rows.
    daily_window = Window.partitionBy("symbol", "quote_date")
    rank = row_number().over(daily_window.orderBy(desc("max_spread"), "window_start"))
    ranked = per_second_stats.select(
        "symbol",
        "quote_date",
        rank.alias("wide_rank"),
        "window_start",
        "max_spread",
        "n_quotes",
    )
    return ranked.filter(col("wide_rank") <= top)


def build_venue_cube(quotes: DataFrame) -> DataFrame:
    """Aggregate relative spreads by tape, bid exchange and ask exchange, with all subtotals.

    ``rolled_up`` is a bitmask: 4, 2 and 1 mark those columns as rolled up. The cube expands its
    input eightfold, so quotes are pre-aggregated to one row per venue and symbol.
    """
    pre_aggregated = (
        quotes.filter(is_tradable())
        .groupBy(*_VENUE_COLUMNS, "symbol")
        .agg(
            count("*").alias("n_quotes"),
            count_if(spread() == 0).alias("n_locked"),
            F.sum(spread_bps()).alias("total_bps"),
            F.max(spread_bps()).alias("max_bps"),
        )
    )
    metrics = {
        "n_quotes": F.sum("n_quotes"),
        "n_symbols": count_distinct("symbol"),
        "n_locked": F.sum("n_locked"),
        "avg_bps": F.sum("total_bps") / F.sum("n_quotes"),
        "max_bps": F.max("max_bps"),
    }
    cube = pre_aggregated.cube(*_VENUE_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return cube.select("rolled_up", *_VENUE_COLUMNS, *metrics)
