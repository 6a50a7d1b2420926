"""Report when a symbol's quotes stop arriving, and when they resume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    timestamp_to_period,
)
from quotegauge.operators.ordering import Ordering, following
from quotegauge.session import cached
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.streaming.arrival_order import validate_arrival_order
from quotegauge.streaming.carried_state import BatchStateStore
from quotegauge.streaming.launch import start_foreach_batch_query

SILENCES = StoreLayout(
    "symbol string, silent_since timestamp, resumed_at timestamp",
    ("symbol", "silent_since"),
    "silent_since",
)

_STATE_SCHEMA = "symbol string, received_at timestamp, is_reported boolean"


def _aggregate_arrivals_by_period(
    arrivals: DataFrame, state: DataFrame, limit_seconds: int
) -> DataFrame:
    """Return each symbol's first and last arrival per period of ``limit_seconds``.

    Arrivals in between can be ignored because no gap within a period can exceed the limit.
    """
    return (
        arrivals.withColumn("is_reported", lit(False))
        .unionByName(state)
        .groupBy(
            "symbol", timestamp_to_period("received_at", limit_seconds).alias("period")
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("silent_since"),
            bool_and("is_reported").alias("is_reported"),
        )
    )


def _compute_arrival_lower_bounds(state: DataFrame, limit_seconds: int) -> DataFrame:
    """Return each symbol's earliest arrival time consistent with the output already written."""
    min_silence = timedelta(seconds=limit_seconds, microseconds=1)
    lower_bound = col("received_at") + when(col("is_reported"), min_silence).otherwise(
        timedelta(0)
    )
    return state.select(
        "symbol", struct(lower_bound.alias("received_at")).alias("floor")
    )


def _detect_silences(
    periods: DataFrame, limit_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the silences opened or closed by a batch, and the updated state."""
    max_arrival_micros = periods.agg(F.max(unix_micros("silent_since"))).first()[0]
    stream_time = timestamp_micros(lit(max_arrival_micros).cast("long"))
    limit_micros = limit_seconds * MICROS_PER_SECOND

    ordering = Ordering.of(periods, ["symbol"], ["period"])
    gaps = ordering.annotate(periods, resumed_at=following("first_at"))
    exceeds_limit = (
        micros_between("silent_since", coalesce("resumed_at", stream_time))
        > limit_micros
    )
    needs_upsert = col("resumed_at").isNotNull() | ~col("is_reported")

    last_seen = periods.groupBy("symbol").agg(
        F.max("silent_since").alias("received_at")
    )
    new_state = last_seen.withColumn(
        "is_reported", micros_between("received_at", stream_time) > limit_micros
    )
    return gaps.filter(exceeds_limit & needs_upsert), new_state


def start_silence_monitor(
    feed: DataFrame,
    store: Store,
    progress: str,
    limit_seconds: int = MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each gap in a symbol's quotes longer than ``limit_seconds`` into ``SILENCES``.

    Stream time is the latest arrival time across all symbols. A silence is written as soon as it
    exceeds the limit in stream time, with a null ``resumed_at`` that is set when quotes resume.
    The job fails before writing if a batch has a missing arrival time, an arrival earlier than the
    symbol's last one, or an arrival that invalidates a reported silence.
    """
    arrivals = feed.filter(col("symbol").isNotNull()).select("symbol", "received_at")
    state_store = BatchStateStore(progress, _STATE_SCHEMA)
    write_batch = store.batch_writer()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = state_store.before(batch_df.sparkSession, batch_id)
        validate_arrival_order(
            batch_df,
            struct("received_at"),
            _compute_arrival_lower_bounds(state, limit_seconds),
        )
        with cached(
            _aggregate_arrivals_by_period(batch_df, state, limit_seconds)
        ) as periods:
            silences, new_state = _detect_silences(periods, limit_seconds)
            write_batch(silences, batch_id)
            state_store.save(new_state, batch_id)

    return start_foreach_batch_query(arrivals, process_batch, progress, every)
