"""Ingest quotes from the feed into the topic, and from capture files into a quote table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotegauge.operators.payloads import encode_quotes
from quotegauge.operators.quotes import filter_symbols
from quotegauge.schemas import FEED_QUOTE_SCHEMA, QUOTE_SCHEMA, enforce_schema
from quotegauge.session import use_default_settings
from quotegauge.sources.feeds import Feed
from quotegauge.sources.topics import Topic
from quotegauge.streaming.launch import start_query, start_append_query

# By default a task sorts all its quotes by date before writing, even though a capture file has
# only one date. With one concurrent writer per date, it falls back to sorting only at this many
# dates, which requires an input split of small files. The limit is low because each open Parquet
# writer has its own buffers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def start_ingestion(
    feed: DataFrame,
    symbols: str | Sequence[str],
    topic: Topic,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish the selected symbols' quotes from a stream as unkeyed JSON records."""
    payloads = encode_quotes(
        filter_symbols(enforce_schema(feed, QUOTE_SCHEMA), symbols)
    )
    return start_query(
        feed.sparkSession,
        topic.publisher(payloads, checkpoint_dir),
        checkpoint_dir,
        trigger_interval,
    )


def start_capture_loader(
    spark: SparkSession,
    capture_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the lines of each capture file to a quote table, exactly once."""
    quotes = Feed(capture_dir, "json").stream(spark)
    return start_append_query(
        quotes, table_path, ["capture_date"], checkpoint_dir, trigger_interval
    )


def run_capture_loader(
    spark: SparkSession,
    capture_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Run :func:`start_capture_loader` with concurrent output writers and await termination.

    Quotes are written as they are read, so no task buffers a large capture file, even a
    compressed one that Spark can't split.
    """
    # The file sink reads the caller's session config on every batch, not only at startup.
    with use_default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        start_capture_loader(
            spark, capture_dir, table_path, checkpoint_dir, trigger_interval
        ).awaitTermination()


def read_loaded_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the quote table written by :func:`start_capture_loader`."""
    return spark.read.schema(f"{FEED_QUOTE_SCHEMA.toDDL()}, capture_date date").parquet(
        table_path
    )
