"""Feed health audits: invalid prices, latency, late-arriving quotes and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from quotegauge import defaults
from quotegauge.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    NANOS_PER_SECOND,
    micros_between,
    nanos_to_period,
    truncate_timestamp,
    truncate_nanos,
    utc_date,
    nanos_to_utc_date,
)
from quotegauge.functions.numbers import is_finite
from quotegauge.functions.prices import depth, spread
from quotegauge.operators.ordering import Ordering, greatest_before
from quotegauge.operators.quantiles import log_bucket, compute_nearest_rank_percentiles
from quotegauge.operators.quotes import filter_identified, with_event_time
from quotegauge.session import truncate_lineage

CANDIDATE_DELAYS = (0, 1, 5, 15, MINUTE, 5 * MINUTE)
PRICE_CLASSES = ("missing", "not_finite", "non_positive", "crossed", "locked", "normal")


def compute_daily_quality(quotes: DataFrame) -> DataFrame:
    """Count quotes by price class, missing timestamp and invalid size per symbol and arrival date.

    Each quote is assigned to the first matching class in ``PRICE_CLASSES``.
    """
    bid, ask = col("bid_price"), col("ask_price")
    price_class = (
        when(bid.isNull() | ask.isNull(), "missing")
        .when(~is_finite(bid) | ~is_finite(ask), "not_finite")
        .when((bid <= 0) | (ask <= 0), "non_positive")
        .when(ask < bid, "crossed")
        .when(ask == bid, "locked")
        .otherwise("normal")
    )
    return quotes.groupBy("symbol", utc_date("received_at").alias("received_date")).agg(
        count("*").alias("n_quotes"),
        *[count_if(price_class == name).alias(f"n_{name}") for name in PRICE_CLASSES],
        count_if(col("ts_ns").isNull()).alias("n_no_time"),
        count_if(depth().isNull()).alias("n_bad_size"),
    )


def compute_latency_by_minute(
    quotes: DataFrame, lateness_seconds: int = defaults.LATENESS_SECONDS
) -> DataFrame:
    """Compute exact event-to-arrival latency statistics per tape and arrival minute."""
    latencies = with_event_time(quotes).select(
        struct(
            "tape", truncate_timestamp("received_at", MINUTE).alias("minute_start")
        ).alias("group"),
        micros_between("event_time", "received_at").alias("latency"),
    )
    latency = col("latency")
    histogram = truncate_lineage(
        latencies.groupBy("group", log_bucket("latency").alias("bucket")).agg(
            count("*").alias("n"),
            count_if(latency < 0).alias("n_early"),
            count_if(latency > lateness_seconds * MICROS_PER_SECOND).alias("n_late"),
            F.min(latency).alias("min_us"),
            F.max(latency).alias("max_us"),
        )
    )
    totals = histogram.groupBy("group").agg(
        F.sum("n").alias("n_quotes"),
        F.sum("n_early").alias("n_early"),
        F.sum("n_late").alias("n_late"),
        F.min("min_us").alias("min_us"),
        F.max("max_us").alias("max_us"),
    )
    percents = {"p50_us": 50, "p99_us": 99}
    percentiles = compute_nearest_rank_percentiles(
        latencies, histogram, "latency", percents
    )
    stats = totals.join(percentiles, "group", "left")
    return stats.select(
        "group.*", "n_quotes", "n_early", "n_late", "min_us", *percents, "max_us"
    )


def simulate_watermark_losses(
    quotes: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the dropped quotes and affected windows for each watermark delay, given in seconds.

    A quote is dropped if an earlier arrival for any symbol has an event time at least that delay
    past the end of the quote's one-second window. This is the worst case, since a streaming query
    only advances its watermark between micro-batches.
    """
    bucketed = filter_identified(quotes).withColumn("second", nanos_to_period("ts_ns"))
    arrival_order = Ordering.of(quotes, [], ["received_at", "quote_id"])
    annotated = arrival_order.annotate(bucketed, newest=greatest_before("second"))
    lateness = col("newest") - col("second") - 1

    # Quotes that are never dropped share a null window, so they pre-aggregate to one row per task.
    window = when(lateness >= min(delays), struct("symbol", "second")).alias("window")
    loss_cols = {delay: f"lost_{index}" for index, delay in enumerate(delays)}
    window_counts = annotated.groupBy(window).agg(
        count("*").alias("n_quotes"),
        *[count_if(lateness >= delay).alias(name) for delay, name in loss_cols.items()],
    )
    delay_stats = [
        struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("n_quotes"), lit(0)).alias("n_quotes"),
            coalesce(F.sum(name), lit(0)).alias("n_lost"),
            count_if(col(name) > 0).alias("n_windows_hit"),
        )
        for delay, name in loss_cols.items()
    ]
    totals = window_counts.agg(array(*delay_stats).alias("outcomes")).select(
        inline("outcomes")
    )
    return totals.withColumn("lost_share", try_divide("n_lost", "n_quotes"))


def find_late_revisions(
    quotes: DataFrame, lateness_seconds: int = defaults.LATENESS_SECONDS
) -> DataFrame:
    """Return the one-second windows that received late quotes, with on-time and final metrics."""
    deadline_micros = (1 + lateness_seconds) * MICROS_PER_SECOND
    is_on_time = micros_between("window_start", "received_at") <= deadline_micros
    window_stats = (
        filter_identified(quotes)
        .withColumn("window_start", truncate_nanos("ts_ns"))
        .groupBy("symbol", "window_start")
        .agg(
            count_if(is_on_time).alias("timely_size"),
            count("*").alias("final_size"),
            avg(when(is_on_time, spread())).alias("timely_avg_spread"),
            avg(spread()).alias("final_avg_spread"),
            F.max("received_at").alias("settled_at"),
        )
    )
    return window_stats.filter(col("final_size") > col("timely_size"))


def detect_outages(quotes: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Find feed-wide gaps of at least ``min_seconds`` between quotes within a UTC date.

    Such a gap cannot fit inside a period of that length, so quotes are first aggregated to each
    period's first and last timestamp. By default, that leaves at most 8,640 rows per date.
    """
    date = nanos_to_utc_date("ts_ns").alias("quote_date")
    periods = (
        quotes.filter(col("ts_ns").isNotNull())
        .groupBy(date, nanos_to_period("ts_ns", min_seconds).alias("period"))
        .agg(F.min("ts_ns").alias("end_ns"), F.max("ts_ns").alias("last_ns"))
    )
    gap_start = lag("last_ns").over(Window.partitionBy("quote_date").orderBy("period"))
    gaps = periods.withColumn("start_ns", gap_start).select(
        "start_ns",
        "end_ns",
        (col("end_ns") - col("start_ns")).alias("gap_ns"),
        "quote_date",
    )
    return gaps.filter(col("gap_ns") >= min_seconds * NANOS_PER_SECOND)
