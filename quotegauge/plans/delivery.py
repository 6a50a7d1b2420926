"""Pipelines that move quotes from the feed through the topic to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotegauge import defaults
from quotegauge.operators.lines import get_latest_valid_points, parse_lines
from quotegauge.operators.payloads import encode_quotes, parse_records
from quotegauge.operators.quotes import filter_symbols
from quotegauge.plans import shared_sql as sql
from quotegauge.plans.parameters import NUM_REPLAY_BATCHES, INCIDENT_TIME, SYMBOL
from quotegauge.schemas import PRICE_COLUMNS
from quotegauge.session import create_temp_path
from quotegauge.sources.feeds import Feed
from quotegauge.sources.playback import split_into_batches, replay_batches
from quotegauge.sources.remote import DryRunSender, RemoteStore
from quotegauge.sources.store import Store
from quotegauge.sources.tables import FEED_QUOTES, SUBSCRIPTIONS, TOPIC_RECORDS
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming.archive import read_archive, start_archive
from quotegauge.streaming.deployment import Deployment
from quotegauge.streaming.ingestion import start_ingestion
from quotegauge.streaming.spread_job import (
    SUBSCRIPTION_POINTS,
    SpreadJobConfig,
    start_replay,
    start_spread_job,
    start_subscription_job,
)

SYMBOL_POINTS_SQL = f"""
SELECT '{defaults.MEASUREMENT}' AS measurement, window_start AS point_time, {sql.METRIC_AGGS}
FROM {sql.IDENTIFIED_QUOTES} WHERE symbol = '{SYMBOL}' GROUP BY window_start
"""


def spread_stats_1s(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one symbol's per-second points in a batch query, including the JSON round trip."""
    quotes = filter_symbols(FEED_QUOTES.read(spark, folder), SYMBOL)
    return SpreadJobConfig().points(encode_quotes(quotes))


def ingest_feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the symbol's quotes and return each topic record with its decoded fields."""
    work_dir = create_temp_path(spark, "ingest")
    topic = FolderTopic(f"{work_dir}/topic")
    feed = FEED_QUOTES.stream(spark, folder)
    start_ingestion(feed, SYMBOL, topic, f"{work_dir}/progress").awaitTermination()
    decoded_columns = ("symbol", *PRICE_COLUMNS, "ts_ns")
    return parse_records(topic.read(spark), decoded_columns).select(
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *decoded_columns,
    )


TOPIC_POINTS_SQL = f"""
SELECT '{defaults.MEASUREMENT}' AS measurement, window_start AS point_time, {sql.METRIC_AGGS}
FROM {sql.DECODED_QUOTES} GROUP BY window_start
"""


def stream_topic_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the spread job over the recorded topic and return the stored points."""
    work_dir = create_temp_path(spark, "spreads")
    topic = FolderTopic(TOPIC_RECORDS.path(folder))
    store = Store(spark, f"{work_dir}/store")
    start_spread_job(spark, topic, store, f"{work_dir}/progress").awaitTermination()
    return store.read().drop("batch_id")


def stream_stats_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Run the spread job in complete output mode, where the watermark does not drop late quotes."""
    work_dir = create_temp_path(spark, "complete")
    store = Store(spark, f"{work_dir}/store")
    job = SpreadJobConfig(
        lateness_seconds=defaults.LATENESS_SECONDS, output_mode="complete"
    )
    replay_batches(
        split_into_batches(
            FolderTopic(TOPIC_RECORDS.path(folder)).read(spark),
            "msg_time",
            NUM_REPLAY_BATCHES,
        ),
        f"{work_dir}/inbox",
        lambda records: job.start(records, store, f"{work_dir}/progress"),
    )
    return store.read().drop("batch_id")


def feed_to_store_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs on half of the feed, append the rest while they are stopped, and restart."""
    work_dir = create_temp_path(spark, "restart")
    feed = Feed(f"{work_dir}/feed")
    store = Store(spark, f"{work_dir}/store")
    deployment = Deployment(
        SYMBOL, feed, FolderTopic(f"{work_dir}/topic"), store, f"{work_dir}/progress"
    )
    for batch in split_into_batches(FEED_QUOTES.read(spark, folder), "received_at", 2):
        batch.write.mode("append").parquet(feed.path)
        deployment.run(spark)
    return store.read().drop("batch_id")


_BACKLOG_TOPIC = "recorded_topic"

# Line protocol cannot represent NaN, infinity or timestamps outside the 64-bit nanosecond range.
DELIVERED_POINTS_SQL = f"""
SELECT measurement, point_time, {sql.finite_or_null("min_spread")} AS min_spread,
       {sql.finite_or_null("max_spread")} AS max_spread, {sql.finite_or_null("avg_spread")} AS avg_spread,
       sample_size
FROM ({SYMBOL_POINTS_SQL}
      UNION ALL SELECT * REPLACE ('{_BACKLOG_TOPIC}' AS measurement) FROM ({TOPIC_POINTS_SQL}))
WHERE try(epoch_us(point_time) * 1000) IS NOT NULL
"""


def rehearse_remote_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a deployment offline and return the points that a remote store would contain.

    The feed and the recorded topic each produce one series. Executors build the real requests
    but save their bodies instead of sending them. To go live, give the same ``Deployment`` a
    ``KafkaTopic``, and a ``RemoteStore`` with a real URL and its default ``send``.
    """
    work_dir = create_temp_path(spark, "rehearsal")
    sender = DryRunSender(f"{work_dir}/requests")
    quarantine_path = f"{work_dir}/quarantine"
    store = RemoteStore(
        "https://store.invalid",
        "desk",
        "spreads",
        "",
        quarantine=quarantine_path,
        send=sender,
    )
    feed = Feed(FEED_QUOTES.path(folder))
    recorded_topic = FolderTopic(TOPIC_RECORDS.path(folder))
    Deployment(
        SYMBOL, feed, FolderTopic(f"{work_dir}/topic"), store, f"{work_dir}/progress"
    ).run(spark)
    backlog_query = start_spread_job(
        spark,
        recorded_topic,
        store,
        f"{work_dir}/backlog",
        SpreadJobConfig(_BACKLOG_TOPIC),
    )
    backlog_query.awaitTermination()
    return get_latest_valid_points(parse_lines(sender.lines(spark))).drop("line_id")


SUBSCRIPTION_POINTS_SQL = f"""
SELECT measurement, window_start AS point_time, symbol, {sql.METRIC_AGGS}
FROM {sql.ROUTED_QUOTES} GROUP BY measurement, window_start, symbol
"""


def stream_subscriptions_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Process all subscriptions from a single feed stream and return the stored points."""
    work_dir = create_temp_path(spark, "subscriptions")
    store = Store(spark, f"{work_dir}/store", SUBSCRIPTION_POINTS)
    feed = FEED_QUOTES.stream(spark, folder)
    subscriptions = SUBSCRIPTIONS.read(spark, folder)
    start_subscription_job(
        feed, subscriptions, store, f"{work_dir}/progress"
    ).awaitTermination()
    return store.read().drop("batch_id")


ARCHIVED_QUOTES_SQL = f"""
SELECT topic_partition, msg_offset, {sql.QUOTE_FIELDS}, {sql.EVENT_TIME} AS event_time,
       window_start::DATE AS quote_date
FROM {sql.DECODED_QUOTES}
"""


def topic_to_quote_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the recorded topic as typed quotes, quarantining invalid records."""
    work_dir = create_temp_path(spark, "archive")
    topic = FolderTopic(TOPIC_RECORDS.path(folder))
    start_archive(
        spark, topic, f"{work_dir}/archive", f"{work_dir}/progress"
    ).awaitTermination()
    return read_archive(spark, f"{work_dir}/archive")


REPLAYED_POINTS_SQL = f"""
WITH starts AS (
    SELECT topic, topic_partition, min(msg_offset) AS start_offset
    FROM {sql.RECORDS} WHERE msg_time >= {sql.timestamp_literal(INCIDENT_TIME)} GROUP BY ALL)
SELECT window_start AS point_time, {sql.METRIC_AGGS}
FROM {sql.DECODED_QUOTES} JOIN starts USING (topic, topic_partition)
WHERE msg_offset >= start_offset GROUP BY window_start
"""


def topic_replay_from_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild points in a new store by replaying the topic from ``INCIDENT_TIME``."""
    work_dir = create_temp_path(spark, "replay")
    topic = FolderTopic(TOPIC_RECORDS.path(folder))
    store = Store(spark, f"{work_dir}/store")
    start_replay(
        spark, topic, INCIDENT_TIME, store, f"{work_dir}/progress"
    ).awaitTermination()
    return store.read().drop("measurement", "batch_id")
