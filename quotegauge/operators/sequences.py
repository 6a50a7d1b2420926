"""Metrics that depend on the order of a symbol's quotes: by event time, then ``quote_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    try_subtract,
    when,
)

from quotegauge.functions.clock import (
    MINUTE,
    NANOS_PER_SECOND,
    nanos_to_period,
    period_start,
    truncate_nanos,
)
from quotegauge.functions.numbers import floor_div, round_half_even
from quotegauge.functions.prices import (
    TICKS_PER_DOLLAR,
    is_valid_price,
    mid_price,
    spread,
    spread_ticks,
)
from quotegauge.operators.ordering import (
    Ordering,
    build_event_ordering,
    following,
    previous,
)
from quotegauge.operators.quotes import filter_identified, filter_tradable
from quotegauge.session import truncate_lineage

# A shock at least triples the spread, and ends once it is at most 1.5 times the pre-shock spread.
SHOCK_FACTOR = 3
RECOVERY_FACTOR = 1.5

# Each log-scale spread band spans a ratio below RECOVERY_FACTOR. The bands cover all doubles.
_BAND_FACTOR = 1.45
_MAX_BAND = 2_000

_ORDER_COLUMNS = ("symbol", "ts_ns", "quote_id")
_MINUTE_NANOS = MINUTE * NANOS_PER_SECOND


def _build_tradable_ordering(quotes: DataFrame, *columns: Column) -> Ordering:
    # Counting before the filter reads only the footers of a Parquet table.
    return build_event_ordering(
        filter_tradable(quotes).select(*_ORDER_COLUMNS, *columns),
        at_most=quotes.count(),
    )


def compute_time_weighted_spreads(
    quotes: DataFrame, max_duration_seconds: int = MINUTE
) -> DataFrame:
    """Compute the time-weighted mean spread per symbol and minute.

    A quote is in effect until the symbol's next quote, for at most ``max_duration_seconds``.
    """
    ordering = _build_tradable_ordering(quotes, spread().alias("spread"))
    with_next = ordering.with_adjacent(ahead=True, next_ns="ts_ns")
    max_duration_ns = lit(max_duration_seconds * NANOS_PER_SECOND)
    quote_intervals = with_next.select(
        "symbol",
        "spread",
        nanos_to_period("ts_ns", MINUTE).alias("minute"),
        pmod("ts_ns", lit(_MINUTE_NANOS)).alias("begin"),
        least(try_subtract("next_ns", "ts_ns"), max_duration_ns).alias("length"),
    ).filter(col("length") > 0)

    # Times are relative to the start of the quote's minute; ``step`` indexes the minutes it covers.
    start_ns = col("begin")
    end_ns = col("begin") + col("length")
    step = col("step")
    minute_offsets = sequence(lit(0), floor_div(end_ns - 1, _MINUTE_NANOS))
    covered_ns = least(end_ns, (step + 1) * _MINUTE_NANOS) - greatest(
        start_ns, step * _MINUTE_NANOS
    )
    return (
        quote_intervals.withColumn("step", explode(minute_offsets))
        .groupBy(
            "symbol", period_start(col("minute") + step, MINUTE).alias("minute_start")
        )
        .agg(
            F.sum(covered_ns).alias("covered_ns"),
            (F.sum(covered_ns * col("spread")) / F.sum(covered_ns)).alias(
                "weighted_spread"
            ),
        )
    )


def build_minute_bars(quotes: DataFrame) -> DataFrame:
    """Build open-high-low-close (OHLC) bars of spread and mid price per symbol and minute.

    ``realized_variance`` sums the squared log returns of the mid price within the minute.
    """
    ordering = _build_tradable_ordering(
        quotes,
        truncate_nanos("ts_ns", MINUTE).alias("minute_start"),
        spread().alias("spread"),
        round_half_even(mid_price(), 6).alias("mid"),
    )
    with_previous = ordering.with_adjacent(before=struct("minute_start", "mid"))
    ranked = with_previous.withColumn("rank", ordering.place())
    ohlc_aggs = []
    for name in ("spread", "mid"):
        ohlc_aggs += [
            min_by(name, "rank").alias(f"open_{name}"),
            F.max(name).alias(f"high_{name}"),
            F.min(name).alias(f"low_{name}"),
            max_by(name, "rank").alias(f"close_{name}"),
        ]
    is_same_minute = col("before.minute_start") == col("minute_start")
    squared_return = when(
        is_same_minute, F.pow(log(try_divide("mid", "before.mid")), 2)
    )
    return ranked.groupBy("symbol", "minute_start").agg(
        *ohlc_aggs,
        count("*").alias("n_quotes"),
        coalesce(F.sum(squared_return), lit(0.0)).alias("realized_variance"),
    )


def find_locked_or_crossed_periods(quotes: DataFrame) -> DataFrame:
    """Find each run of a symbol's quotes with a spread of zero or less, and when it ended.

    Quotes without a valid bid and ask neither extend nor end a run.
    """
    valid_quotes = filter_identified(quotes).filter(
        is_valid_price("bid_price") & is_valid_price("ask_price")
    )
    spreads = valid_quotes.select(*_ORDER_COLUMNS, spread().alias("spread"))
    sort_key = struct("ts_ns", "quote_id")
    has_positive_spread = col("spread") > 0
    # Quotes in one run share the same next positive-spread quote, so it serves as the grouping key.
    annotated = build_event_ordering(quotes).annotate(
        spreads, cleared_by=following(when(has_positive_spread, sort_key))
    )
    return (
        annotated.filter(~has_positive_spread)
        .groupBy("symbol", "cleared_by")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("n_quotes"),
            count_if(col("spread") < 0).alias("n_crossed"),
            F.min("spread").alias("min_spread"),
        )
        .select(
            col("first.quote_id").alias("first_quote_id"),
            "symbol",
            col("first.ts_ns").alias("start_ns"),
            col("cleared_by.ts_ns").alias("end_ns"),
            "n_quotes",
            "n_crossed",
            "min_spread",
        )
    )


def _spread_band(width: Column) -> Column:
    band = floor(log(_BAND_FACTOR, greatest(width, lit(1.0))))
    return least(band, lit(_MAX_BAND))


def compute_shock_recoveries(
    quotes: DataFrame, horizon_seconds: int = MINUTE
) -> DataFrame:
    """Find each sudden spread widening and its recovery time, if it recovers within the horizon.

    This avoids joining shocks to all subsequent quotes. A shock is assigned to the spread band
    containing its recovery threshold, and a narrowing is exploded into every band it crosses. A
    band has at most one unrecovered shock, since a second shock with so similar a base implies
    that the first has recovered. So each narrowing only needs the latest shock in the band.
    """
    ordering = _build_tradable_ordering(quotes, spread_ticks().alias("width"))
    width, prev_width = col("width"), col("base")
    is_shock = (prev_width > 0) & (width >= SHOCK_FACTOR * prev_width)
    spread_changes = truncate_lineage(
        ordering.with_adjacent(base=width).filter(is_shock | (width < prev_width))
    )

    bands = when(is_shock, array(_spread_band(RECOVERY_FACTOR * prev_width))).when(
        width < prev_width, sequence(_spread_band(width), _spread_band(prev_width))
    )
    current_shock = when(is_shock, struct("quote_id", "ts_ns", "base", "width"))
    band_events = ordering.within("band").annotate(
        spread_changes.withColumn("band", explode(bands)),
        waiting=previous(current_shock),
    )

    is_recovery = ~is_shock & (width <= RECOVERY_FACTOR * col("waiting.base"))
    shocks = (
        band_events.filter(is_shock | is_recovery)
        .groupBy("symbol", coalesce(current_shock, "waiting").alias("shock"))
        .agg(F.min(when(is_recovery, col("ts_ns"))).alias("recovered_ns"))
    )
    recovery_ns = try_subtract("recovered_ns", "shock.ts_ns")
    return shocks.select(
        "shock.quote_id",
        "symbol",
        "shock.ts_ns",
        (col("shock.base") / TICKS_PER_DOLLAR).alias("base_spread"),
        (col("shock.width") / TICKS_PER_DOLLAR).alias("shock_spread"),
        when(recovery_ns <= horizon_seconds * NANOS_PER_SECOND, recovery_ns).alias(
            "recovery_ns"
        ),
    )
