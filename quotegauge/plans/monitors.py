"""Streaming monitors, run to completion over a recorded feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotegauge.plans import shared_sql as sql
from quotegauge.plans.parameters import NUM_REPLAY_BATCHES, RECORDING_START, SYMBOL
from quotegauge.session import create_temp_path
from quotegauge.sources.playback import split_into_batches, replay_batches
from quotegauge.sources.store import Store
from quotegauge.sources.tables import (
    FEED_QUOTES,
    SUBSCRIPTIONS,
    TOPIC_RECORDS,
    read_latest_points,
)
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming import (
    alerts,
    bursts,
    distinct_stats,
    live_tables,
    silences,
    spread_job,
)

_QUOTE_PRICE_COLUMNS = ("symbol", "ts_ns", "bid_price", "ask_price")


def _replay_feed(
    quotes: DataFrame,
    work_dir: str,
    start: Callable[..., StreamingQuery],
    target: Store | str,
) -> None:
    """Replay ``quotes`` in batches ordered by arrival time, restarting the job for each batch."""
    batches = split_into_batches(quotes, "received_at", NUM_REPLAY_BATCHES)
    replay_batches(
        batches,
        f"{work_dir}/inbox",
        lambda feed: start(feed, target, f"{work_dir}/progress"),
    )


def stream_spread_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's one-second windows, emitted once after a one-second watermark delay."""
    work_dir = create_temp_path(spark, "closed-windows")
    quotes = FEED_QUOTES.read(spark, folder).select(
        *_QUOTE_PRICE_COLUMNS, "received_at"
    )
    _replay_feed(
        quotes, work_dir, spread_job.start_closed_windows, f"{work_dir}/seconds"
    )
    return spread_job.read_closed_windows(spark, f"{work_dir}/seconds")


DISTINCT_STATS_SQL = f"""
SELECT symbol, window_start, {sql.METRIC_AGGS}
FROM (SELECT DISTINCT {sql.QUOTE_FIELDS}, spread, window_start FROM {sql.IDENTIFIED_QUOTES})
GROUP BY 1, 2
"""


def stream_dedup_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-second statistics, deduplicating redelivered quotes even across restarts."""
    work_dir = create_temp_path(spark, "distinct-stats")
    store = Store(spark, f"{work_dir}/store", distinct_stats.PARTIAL_SECOND_STATS)
    _replay_feed(
        FEED_QUOTES.read(spark, folder),
        work_dir,
        distinct_stats.start_distinct_stats,
        store,
    )
    return distinct_stats.read_distinct_stats(store)


SLIDING_AVERAGES_SQL = f"""
WITH seconds AS (
    SELECT symbol, window_start AS second_start, avg(spread) AS mean, count(*) AS n
    FROM {sql.IDENTIFIED_QUOTES} WHERE isfinite(spread) GROUP BY 1, 2),
windows AS (
    SELECT *, {sql.bucket("second_start", 5)} - to_seconds(unnest([0, 5, 10])) AS window_start
    FROM seconds)
SELECT symbol, window_start, avg(mean) AS smoothed_spread, count(*) AS n_seconds,
       sum(n)::BIGINT AS n_quotes
FROM windows GROUP BY 1, 2
"""


def stream_sliding_average_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Average each symbol's per-second spreads over 15-second windows sliding every 5 seconds."""
    work_dir = create_temp_path(spark, "sliding-average")
    store = Store(spark, f"{work_dir}/store", live_tables.SLIDING_AVERAGES)
    feed = FEED_QUOTES.stream(spark, folder)
    live_tables.start_sliding_average(
        feed, store, f"{work_dir}/progress"
    ).awaitTermination()
    return store.read().drop("batch_id")


LATEST_QUOTES_SQL = f"""
SELECT symbol, quote_id, ts_ns, bid_price, bid_size, ask_price, ask_size, spread,
       count(*) OVER (PARTITION BY symbol) AS n_quotes
FROM {sql.TRADABLE_QUOTES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts_ns DESC, quote_id DESC) = 1
"""


def stream_latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live table of each symbol's latest quote and spread."""
    work_dir = create_temp_path(spark, "latest-quotes")
    store = Store(spark, f"{work_dir}/store", live_tables.LATEST_QUOTES)
    feed = FEED_QUOTES.stream(spark, folder)
    live_tables.start_latest_quotes(
        feed, store, f"{work_dir}/progress"
    ).awaitTermination()
    return store.read().drop("batch_id")


QUOTE_BURSTS_SQL = f"""
WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER stock + INTERVAL 1 SECOND AS is_break
    FROM {sql.IDENTIFIED_QUOTES} WINDOW stock AS (PARTITION BY symbol ORDER BY event_time)),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY event_time) AS burst
    FROM pauses)
SELECT symbol, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS n_quotes,
       min({sql.finite_or_null("spread")}) AS min_spread, max({sql.finite_or_null("spread")}) AS max_spread
FROM numbered GROUP BY symbol, burst HAVING count(*) >= 10
"""


def stream_quote_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's bursts of ten or more quotes, with their min and max spreads."""
    work_dir = create_temp_path(spark, "bursts")
    store = Store(spark, f"{work_dir}/runs", bursts.QUOTE_RUNS_LAYOUT)
    feed = FEED_QUOTES.stream(spark, folder)
    bursts.start_burst_detector(feed, store, f"{work_dir}/progress").awaitTermination()
    return bursts.read_bursts(store)


SPREAD_ALERTS_SQL = f"""
WITH fresh AS (
    SELECT quote_id, symbol, received_at, round(bps, 6) AS bps FROM {sql.TRADABLE_QUOTES}
    QUALIFY ts_ns = max(ts_ns) OVER (PARTITION BY symbol ORDER BY received_at, quote_id)),
decisive AS (
    SELECT *, if(bps > 50, 'raised', 'cleared') AS alert FROM fresh WHERE bps > 50 OR bps < 25)
SELECT * FROM decisive
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY symbol ORDER BY received_at, quote_id)
"""


def stream_wide_spread_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of spread alerts, raised above 50 basis points and cleared below 25."""
    work_dir = create_temp_path(spark, "alerts")
    store = Store(spark, f"{work_dir}/alerts", alerts.ALERTS_LAYOUT)
    quotes = FEED_QUOTES.read(spark, folder).select(
        "quote_id", *_QUOTE_PRICE_COLUMNS, "received_at"
    )
    _replay_feed(quotes, work_dir, alerts.start_wide_spread_alerts, store)
    return store.read().drop("batch_id")


SILENCES_SQL = f"""
WITH arrivals AS (SELECT DISTINCT symbol, received_at FROM {sql.QUOTES} WHERE symbol IS NOT NULL)
SELECT symbol, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
FROM arrivals
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 60 SECONDS
"""


def stream_silent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps of over a minute in each symbol's quote arrivals, including ongoing gaps."""
    work_dir = create_temp_path(spark, "silences")
    store = Store(spark, f"{work_dir}/store", silences.SILENCES)
    arrivals = FEED_QUOTES.read(spark, folder).select("symbol", "received_at")
    _replay_feed(arrivals, work_dir, silences.start_silence_monitor, store)
    return store.read().drop("batch_id")


def _window_stats_sql(quotes: str) -> str:
    return f"""(SELECT window_start, count(*) AS size, avg({sql.finite_or_null("spread")}) AS spread
    FROM {quotes} WHERE symbol = '{SYMBOL}' GROUP BY 1)"""


FEED_COMPARISON_SQL = f"""
SELECT window_start,
       CASE WHEN t.size IS NULL THEN 'feed' WHEN f.size IS NULL THEN 'topic' ELSE 'both' END
           AS seen_in,
       coalesce(f.size, 0) AS feed_size, coalesce(t.size, 0) AS topic_size,
       f.spread AS feed_spread, t.spread AS topic_spread
FROM {_window_stats_sql(sql.IDENTIFIED_QUOTES)} f FULL JOIN {_window_stats_sql(sql.DECODED_QUOTES)} t USING (window_start)
"""


def stream_compare_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the symbol's per-second quote counts and spreads between the feed and the topic."""
    work_dir = create_temp_path(spark, "comparison")
    store = Store(spark, f"{work_dir}/store", live_tables.FEED_COMPARISON)
    feed = FEED_QUOTES.stream(spark, folder)
    topic = FolderTopic(TOPIC_RECORDS.path(folder))
    query = live_tables.start_feed_comparison(
        feed, topic, SYMBOL, store, f"{work_dir}/progress"
    )
    query.awaitTermination()
    return store.read().drop("batch_id")


SPREAD_RATIOS_SQL = f"""
WITH live AS (
    SELECT measurement, minute_start, count(*) AS n_quotes, avg(spread) AS live_spread
    FROM {sql.ROUTED_QUOTES} WHERE {sql.IS_TRADABLE} GROUP BY 1, 2),
usual AS (
    SELECT measurement, median(avg_spread) AS usual_spread FROM {sql.POINTS}
    WHERE isfinite(avg_spread) AND point_time < {sql.timestamp_literal(RECORDING_START)} GROUP BY 1)
SELECT *, CASE WHEN usual_spread > 0 THEN live_spread / usual_spread END AS spread_ratio
FROM live LEFT JOIN usual USING (measurement)
"""


def stream_spread_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of each subscription's per-minute spread to its historical baseline."""
    work_dir = create_temp_path(spark, "ratios")
    store = Store(spark, f"{work_dir}/store", live_tables.SPREAD_RATIOS)
    baselines = live_tables.compute_baseline_spreads(
        read_latest_points(spark, folder), RECORDING_START
    )
    feed = FEED_QUOTES.stream(spark, folder)
    subscriptions = SUBSCRIPTIONS.read(spark, folder)
    query = live_tables.start_spread_ratios(
        feed, subscriptions, baselines, store, f"{work_dir}/progress"
    )
    query.awaitTermination()
    return store.read().drop("batch_id")
