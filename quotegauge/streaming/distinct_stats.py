"""Per-second spread statistics over deduplicated quotes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.clock import truncate_nanos
from quotegauge.operators.quotes import (
    QUOTE_DEDUP_KEY,
    filter_identified,
    with_event_time,
)
from quotegauge.operators.spread_stats import merged_metric_aggs, partial_metric_aggs
from quotegauge.schemas import PRICE_COLUMNS
from quotegauge.session import use_default_settings
from quotegauge.sources.file_streams import validate_output_checkpoint
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.streaming.launch import start_foreach_batch_query

# Partial aggregates per second and batch. Including batch_id in the key makes replays idempotent.
PARTIAL_SECOND_STATS = StoreLayout(
    "symbol string, window_start timestamp, min_spread double, max_spread double, "
    "spread_sum double, n_spreads bigint, sample_size bigint",
    ("symbol", "window_start", "batch_id"),
    "window_start",
)

# The state row count is only used for monitoring and would cost an extra lookup per quote.
_DISABLE_STATE_ROW_TRACKING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def _deduplicate_quotes(feed: DataFrame, lateness_seconds: int | None) -> DataFrame:
    """Emit each distinct quote once, in the first batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a quote to one task, whereas an aggregation
    combines them map-side. A quote is new if all its occurrences have the same batch timestamp.
    """
    distinct_quotes = (
        with_event_time(filter_identified(feed), lateness_seconds)
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_time", *QUOTE_DEDUP_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return distinct_quotes.filter("is_new").select("symbol", "ts_ns", *PRICE_COLUMNS)


def start_distinct_stats(
    feed: DataFrame,
    store: Store,
    progress: str,
    lateness_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate new quotes into a ``PARTIAL_SECOND_STATS`` store tied to checkpoint ``progress``.

    By default, duplicates are detected however far apart they arrive, which keeps every distinct
    quote in state. ``lateness_seconds`` sets a watermark that evicts older quotes from state and
    drops late arrivals.
    """
    validate_output_checkpoint(feed.sparkSession, store.path, progress)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_second = batch_df.groupBy(
            "symbol", truncate_nanos("ts_ns").alias("window_start")
        )
        store.upsert(by_second.agg(*partial_metric_aggs()), batch_id)

    with use_default_settings(feed.sparkSession, _DISABLE_STATE_ROW_TRACKING_SETTINGS):
        return start_foreach_batch_query(
            _deduplicate_quotes(feed, lateness_seconds), process_batch, progress, every
        )


def read_distinct_stats(store: Store, since: datetime | None = None) -> DataFrame:
    """Return the four metrics per symbol and second for the distinct quotes seen so far."""
    return (
        store.read(since).groupBy("symbol", "window_start").agg(*merged_metric_aggs())
    )
