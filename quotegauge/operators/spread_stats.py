"""Core aggregation: min, max and mean spread and quote count per time window."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    try_divide,
    window,
)

from quotegauge import defaults
from quotegauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    nanos_to_period,
    period_start,
    add_seconds,
    truncate_timestamp,
    truncate_nanos,
)
from quotegauge.functions.prices import spread
from quotegauge.operators.quotes import (
    filter_identified,
    route_to_subscriptions,
    with_event_time,
)
from quotegauge.schemas import METRICS, PRICE_COLUMNS

TIMEFRAMES = (15, MINUTE, 15 * MINUTE, HOUR, DAY)

# Spark's watermark starts at the epoch, so pre-epoch quotes would immediately be late. To avoid
# this, event times are shifted 400 calendar years ahead. Query progress shows the shifted times.
_WATERMARK_LEAD_SECONDS = 146_097 * DAY


def compute_spread_series(
    quotes: DataFrame, window_seconds: int = defaults.WINDOW_SECONDS
) -> DataFrame:
    """Return the spread and window bounds of each quote that has a timestamp."""
    window_index = nanos_to_period("ts_ns", window_seconds)
    return with_event_time(quotes).select(
        "quote_id",
        "symbol",
        "event_time",
        spread().alias("spread"),
        period_start(window_index, window_seconds).alias("window_start"),
        period_start(window_index + 1, window_seconds).alias("window_end"),
    )


def compute_spread_stats(
    quotes: DataFrame,
    group_cols: Sequence[str] = (),
    window_seconds: int = defaults.WINDOW_SECONDS,
    lateness_seconds: int | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Aggregate the four metrics by ``group_cols`` and ``window_start``, in batch or streaming mode.

    Windows are epoch-aligned and empty ones are omitted. Only quotes without a timestamp are
    dropped: duplicates, zero prices and crossed quotes are included. A null spread counts only
    toward ``sample_size``. NaN sorts highest and propagates to the mean. Without ``group_cols``,
    all symbols are aggregated together. ``changed_only`` prevents a stream in complete output mode
    from re-emitting windows that the current micro-batch did not update.
    """
    aligned_lead_seconds = (
        math.ceil(_WATERMARK_LEAD_SECONDS / window_seconds) * window_seconds
    )
    shift_seconds = 0 if lateness_seconds is None else aligned_lead_seconds
    aggs = [
        F.min(spread()).alias("min_spread"),
        F.max(spread()).alias("max_spread"),
        avg(spread()).alias("avg_spread"),
        count("*").alias("sample_size"),
    ]
    events = with_event_time(quotes, lateness_seconds, shift_seconds)
    if changed_only:
        # In streaming, current_timestamp() identifies the micro-batch and is stable across replays.
        events = events.withColumn("batch_time", current_timestamp())
        aggs.append(F.max("batch_time").alias("changed_at"))
    stats = events.groupBy(
        *group_cols, window("event_time", f"{window_seconds} seconds")
    ).agg(*aggs)
    if changed_only:
        stats = stats.filter(col("changed_at") >= current_timestamp())
    return stats.select(
        *group_cols,
        add_seconds("window.start", -shift_seconds).alias("window_start"),
        *METRICS,
    )


def to_points(stats: DataFrame, measurement: str | None = None) -> DataFrame:
    """Convert window statistics to points timestamped at the window start.

    Points are assigned to ``measurement`` if given; otherwise the existing column is used.
    """
    points = stats.withColumnRenamed("window_start", "point_time")
    if measurement is None:
        return points
    return points.select(lit(measurement).alias("measurement"), "*")


def compute_subscription_points(
    quotes: DataFrame, subscriptions: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Compute per-second points for each subscription, including its ``symbol``."""
    routed = route_to_subscriptions(
        quotes.select("symbol", "ts_ns", *PRICE_COLUMNS), subscriptions
    )
    group_cols = ("measurement", "symbol")
    return to_points(
        compute_spread_stats(routed, group_cols, lateness_seconds=lateness_seconds)
    )


def partial_metric_aggs() -> list[Column]:
    """Return partial aggregates that :func:`merged_metric_aggs` merges without averaging averages."""
    return [
        F.min(spread()).alias("min_spread"),
        F.max(spread()).alias("max_spread"),
        F.sum(spread()).alias("spread_sum"),
        count(spread()).alias("n_spreads"),
        count("*").alias("sample_size"),
    ]


def merged_metric_aggs() -> list[Column]:
    """Return aggregates that merge :func:`partial_metric_aggs` results into the four metrics."""
    return [
        F.min("min_spread").alias("min_spread"),
        F.max("max_spread").alias("max_spread"),
        try_divide(F.sum("spread_sum"), F.sum("n_spreads")).alias("avg_spread"),
        F.sum("sample_size").alias("sample_size"),
    ]


def compute_timeframe_stats(
    quotes: DataFrame, timeframes: Sequence[int] = TIMEFRAMES
) -> DataFrame:
    """Compute the four metrics per symbol for each window length in ``timeframes`` (seconds).

    Quotes are pre-aggregated once at the finest grain needed, then exploded by timeframe.
    """
    grain = truncate_nanos("ts_ns", math.gcd(*timeframes)).alias("grain")
    partials = (
        filter_identified(quotes).groupBy("symbol", grain).agg(*partial_metric_aggs())
    )
    windows = [
        struct(
            lit(timeframe).alias("frame_seconds"),
            truncate_timestamp("grain", timeframe).alias("window_start"),
        )
        for timeframe in timeframes
    ]
    exploded = partials.select("*", inline(array(*windows)))
    return exploded.groupBy("symbol", "frame_seconds", "window_start").agg(
        *merged_metric_aggs()
    )
