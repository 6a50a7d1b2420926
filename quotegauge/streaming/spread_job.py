"""The spread job: aggregate quotes per window and upsert the resulting points into a store."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from quotegauge import defaults
from quotegauge.functions.clock import as_utc, utc_date
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.payloads import parse_records
from quotegauge.operators.quotes import filter_identified, is_future_dated
from quotegauge.operators.spread_stats import (
    compute_spread_stats,
    compute_subscription_points,
    to_points,
)
from quotegauge.schemas import METRICS_DDL, POINT_KEY, PRICE_COLUMNS
from quotegauge.session import cached, overridden_settings
from quotegauge.sources.generations import Generations
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.sources.topics import Topic
from quotegauge.streaming.launch import (
    UpsertSink,
    start_append_query,
    start_foreach_batch_query,
    start_upsert_query,
)

SUBSCRIPTION_POINTS = StoreLayout(
    f"measurement string, point_time timestamp, symbol string, {METRICS_DDL}",
    POINT_KEY,
    "point_time",
)


@dataclass(frozen=True)
class SpreadJobConfig:
    """Settings for aggregating quotes into one measurement's points, without grouping by symbol.

    ``lateness_seconds`` is the watermark delay: older windows are finalized and evicted from state.
    Without it, arbitrarily late quotes update their windows, and state grows by one row per window.

    ``max_lead_seconds`` excludes quotes whose event time is too far ahead of the record timestamp.
    Set it when using a watermark, or one bad timestamp can advance the watermark by years.

    ``output_mode`` controls what a batch writes: ``update`` writes the changed windows, and
    ``append`` writes each window once, when it closes. In ``complete`` mode windows never close,
    regardless of the watermark; Spark scans them all in each batch, but only changes are written.

    Quotes are pre-aggregated on the map side, and a series has only one state row per window. A few
    ``state_partitions`` are therefore enough, and each one costs a commit in every batch.
    """

    measurement: str = defaults.MEASUREMENT
    window_seconds: int = defaults.WINDOW_SECONDS
    lateness_seconds: int | None = None
    output_mode: str = "update"
    max_lead_seconds: int | None = None
    state_partitions: int = 2

    def __post_init__(self) -> None:
        if self.output_mode not in ("update", "complete", "append"):
            raise ValueError(f"unknown output_mode {self.output_mode!r}")
        if self.output_mode == "append" and self.lateness_seconds is None:
            raise ValueError(
                "append mode needs lateness_seconds, or no window would ever close"
            )

    def is_set_aside(self) -> Column:
        """Return a predicate for decoded records future-dated beyond ``max_lead_seconds``."""
        if self.max_lead_seconds is None:
            return lit(False)
        return is_future_dated("msg_time", self.max_lead_seconds)

    def points(self, records: DataFrame) -> DataFrame:
        """Compute points from a batch or streaming DataFrame of topic records."""
        quotes = parse_records(records, PRICE_COLUMNS).filter(~self.is_set_aside())
        changed_only = records.isStreaming and self.output_mode == "complete"
        stats = compute_spread_stats(
            quotes, (), self.window_seconds, self.lateness_seconds, changed_only
        )
        return to_points(stats, self.measurement)

    def start(
        self,
        records: DataFrame,
        store: UpsertSink,
        progress: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Aggregate a stream of records and upsert each micro-batch's points into the store."""
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with overridden_settings(records.sparkSession, shuffle_settings):
            return start_upsert_query(
                self.points(records), store, progress, every, self.output_mode
            )


def start_spread_job(
    spark: SparkSession,
    topic: Topic,
    store: UpsertSink,
    progress: str,
    config: SpreadJobConfig = SpreadJobConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Consume the topic from its earliest offsets and upsert the points into the store."""
    return config.start(topic.subscribe(spark), store, progress, every)


def start_clock_quarantine(
    spark: SparkSession,
    topic: Topic,
    table: str,
    progress: str,
    config: SpreadJobConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Append the future-dated records excluded by ``config`` to a Parquet table, exactly once."""
    records = parse_records(topic.subscribe(spark), ()).filter(config.is_set_aside())
    return start_append_query(records.drop("reason"), table, [], progress, every)


def compute_starting_offsets(records: DataFrame, since: datetime) -> DataFrame:
    """Return each partition's first offset timestamped at or after ``since``, or its end offset."""
    first_offset = F.min(when(col("msg_time") >= as_utc(since), col("msg_offset")))
    start_offset = coalesce(first_offset, F.max("msg_offset") + 1)
    return records.groupBy("topic_partition").agg(start_offset.alias("start_offset"))


def read_starting_offsets(spark: SparkSession, progress: str) -> DataFrame:
    """Read a replay's starting offsets from its checkpoint directory, ``progress``."""
    offsets_dir = Generations(spark, f"{progress}/starting-offsets").current()
    return spark.read.schema("topic_partition int, start_offset bigint").parquet(
        offsets_dir
    )


def start_replay(
    spark: SparkSession,
    topic: Topic,
    since: datetime,
    store: Store,
    progress: str,
    config: SpreadJobConfig = SpreadJobConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Replay the topic through the spread job from ``since``, for example after state loss.

    Record timestamps may be out of order, so ``since`` only determines each partition's starting
    offset; all later records are read. The offsets are persisted once and reused on restart. The
    store must be new, because partially replayed windows would overwrite complete ones.
    """
    offset_store = Generations(spark, f"{progress}/starting-offsets")
    if not offset_store.exist():
        if store.generations.exist():
            raise ValueError(f"a replay needs a new store, but {store.path} is in use")
        offset_store.publish(
            compute_starting_offsets(topic.read(spark, since), since).write.parquet
        )
    starting_offsets = read_starting_offsets(spark, progress)
    records = topic.subscribe(spark, since)
    records = lookup_join(
        records, starting_offsets, "topic_partition", "left", salt_by="msg_offset"
    )
    in_offset_range = col("start_offset").isNull() | (
        col("msg_offset") >= col("start_offset")
    )
    # Records in a file-backed topic have no offsets, but their timestamps follow batch order.
    in_time_range = col("msg_time") >= as_utc(since)
    should_replay = when(col("msg_offset").isNull(), in_time_range).otherwise(
        in_offset_range
    )
    return config.start(records.filter(should_replay), store, progress, every)


def start_subscription_job(
    feed: DataFrame,
    subscriptions: DataFrame,
    store: UpsertSink,
    progress: str,
    lateness_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert points for all subscriptions from one stream into a ``SUBSCRIPTION_POINTS`` store."""
    points = compute_subscription_points(feed, subscriptions, lateness_seconds)
    return start_upsert_query(points, store, progress, every)


def start_write_path(
    writes: DataFrame, store: Store, progress: str, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of writes versioned by their own ``batch_id``, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(store.resolve(batch_df)) as latest_writes:
            store.append(latest_writes)

    return start_foreach_batch_query(writes, process_batch, progress, every)


def start_closed_windows(
    feed: DataFrame,
    table: str,
    progress: str,
    lateness_seconds: int = defaults.LATENESS_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each symbol's one-second windows once, when they close, and evict them from state."""
    stats = compute_spread_stats(
        filter_identified(feed), ["symbol"], lateness_seconds=lateness_seconds
    )
    stats_with_date = stats.withColumn("date", utc_date("window_start"))
    return start_append_query(stats_with_date, table, ["date"], progress, every)


def read_closed_windows(spark: SparkSession, table: str) -> DataFrame:
    """Read the windows written by :func:`start_closed_windows`."""
    schema_ddl = f"symbol string, window_start timestamp, {METRICS_DDL}, date date"
    return spark.read.schema(schema_ddl).parquet(table).drop("date")
