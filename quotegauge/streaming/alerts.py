"""Raise an alert when a symbol's spread widens, and clear it when the spread narrows again."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.prices import spread_bps
from quotegauge.operators.ordering import Ordering, greatest_before, previous
from quotegauge.operators.quotes import filter_tradable
from quotegauge.session import cached
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.streaming.arrival_order import validate_arrival_order
from quotegauge.streaming.carried_state import BatchStateStore
from quotegauge.streaming.launch import start_foreach_batch_query

ALERTS_LAYOUT = StoreLayout(
    "quote_id bigint, symbol string, received_at timestamp, bps double, alert string",
    ("received_at", "quote_id"),
    "received_at",
)

_STATE_DDL = (
    "symbol string, ts_ns bigint, is_wide boolean, "
    "last_arrival struct<received_at: timestamp, quote_id: bigint>"
)
_ARRIVAL_COLUMNS = ("received_at", "quote_id")


def _find_transition_candidates(
    quotes: DataFrame, state: DataFrame, ordering: Ordering, is_wide: Column
) -> DataFrame:
    """Return the quotes that may change a symbol's state, with an ``is_wide`` column.

    Drops quotes that are stale, lie between the thresholds, or repeat the previous ``is_wide``
    value in their slice.
    """
    # Seed each symbol's state as a sentinel quote beyond the matching threshold. Its arrival time
    # and ID are null, so it sorts before the real quotes.
    sentinel_bps = when(col("is_wide"), math.inf).otherwise(-math.inf).alias("bps")
    seeded = quotes.unionByName(
        state.select("symbol", "ts_ns", sentinel_bps), allowMissingColumns=True
    )
    classified = ordering.annotate(
        seeded, newest_ns=greatest_before("ts_ns")
    ).withColumn("is_wide", is_wide)
    is_in_order = col("newest_ns").isNull() | (col("ts_ns") >= col("newest_ns"))
    beyond_threshold = classified.filter(is_in_order & col("is_wide").isNotNull())
    with_previous = ordering.annotate_slices(
        beyond_threshold, repeated=previous("is_wide")
    )
    return with_previous.filter(~col("is_wide").eqNullSafe(col("repeated")))


def _build_alerts(candidates: DataFrame, ordering: Ordering) -> DataFrame:
    with_previous = ordering.annotate(candidates, was_wide=previous("is_wide"))
    is_transition = col("is_wide") != coalesce("was_wide", lit(False))
    alert = when(col("is_wide"), "raised").otherwise("cleared")
    return with_previous.filter(col("quote_id").isNotNull() & is_transition).withColumn(
        "alert", alert
    )


def _compute_next_state(
    quotes: DataFrame, state: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each symbol's latest event time, arrival and ``is_wide`` value."""
    timestamps = quotes.select(
        "symbol", "ts_ns", struct(*_ARRIVAL_COLUMNS).alias("last_arrival")
    )
    max_aggs = [F.max(name).alias(name) for name in ("ts_ns", "last_arrival")]
    latest = (
        timestamps.union(state.select(*timestamps.columns))
        .groupBy("symbol")
        .agg(*max_aggs)
    )
    latest_is_wide = max_by("is_wide", struct(*_ARRIVAL_COLUMNS)).alias("is_wide")
    return latest.join(
        candidates.groupBy("symbol").agg(latest_is_wide), "symbol", "left"
    )


def start_wide_spread_alerts(
    feed: DataFrame,
    log: Store,
    progress: str,
    raise_above_bps: float = 50,
    clear_below_bps: float = 25,
    every: str | None = None,
) -> StreamingQuery:
    """Log each symbol's transitions between normal and wide spreads to an ``ALERTS_LAYOUT`` store.

    The gap between the thresholds (hysteresis) keeps alerts from flapping. Quotes are processed
    in arrival order, and any with an event time older than one already seen is ignored. The job
    fails before writing if a quote has no arrival time or precedes its symbol's last arrival.
    """
    if clear_below_bps > raise_above_bps:
        raise ValueError("clear_below_bps must not exceed raise_above_bps")
    bps = col("bps")
    is_wide = when(bps > raise_above_bps, True).when(bps < clear_below_bps, False)
    with_bps = filter_tradable(feed).withColumn("bps", F.round(spread_bps(), 6))
    quotes = with_bps.select("symbol", *_ARRIVAL_COLUMNS, "ts_ns", "bps")
    state_store = BatchStateStore(progress, _STATE_DDL)
    write_alerts = log.batch_writer()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = state_store.before(batch_df.sparkSession, batch_id)
        with cached(batch_df):
            lower_bounds = state.select("symbol", col("last_arrival").alias("floor"))
            validate_arrival_order(batch_df, struct(*_ARRIVAL_COLUMNS), lower_bounds)
            ordering = Ordering.of(batch_df, ["symbol"], _ARRIVAL_COLUMNS)
            with cached(
                _find_transition_candidates(batch_df, state, ordering, is_wide)
            ) as candidates:
                write_alerts(_build_alerts(candidates, ordering), batch_id)
                state_store.save(
                    _compute_next_state(batch_df, state, candidates), batch_id
                )

    return start_foreach_batch_query(quotes, process_batch, progress, every)
