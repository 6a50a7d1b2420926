"""Tests for streaming monitor output between micro-batches and after restarts and replays."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quotegauge.operators.quotes import filter_identified
from quotegauge.operators.spread_stats import compute_spread_stats
from quotegauge.plans.monitors import stream_spread_closed_windows
from quotegauge.schemas import (
    POINT_WRITE_SCHEMA,
    SUBSCRIPTION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from quotegauge.sources.feeds import Feed
from quotegauge.sources.store import Store
from quotegauge.sources.tables import FEED_QUOTES
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming import alerts, bursts, distinct_stats, live_tables, silences
from quotegauge.streaming.spread_job import read_closed_windows, start_closed_windows
from tests.builders import (
    EPOCH,
    NAN,
    at,
    write_stream_file,
    delete_last_commit,
    make_df,
    to_epoch_nanos,
    encode_payload,
    point,
    quote,
    record,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def monitor(spark, tmp_path):
    """Return a factory for a job's sink and a function that runs and optionally replays a batch."""

    def make_monitor(start_query, layout=None, **job_options):
        sink = (
            Store(spark, str(tmp_path / "out"), layout)
            if layout
            else str(tmp_path / "out")
        )

        def run_query():
            feed = Feed(str(tmp_path / "feed")).stream(spark)
            query = start_query(feed, sink, str(tmp_path / "progress"), **job_options)
            query.awaitTermination()
            return query

        def run_batch(quotes, replay=False):
            write_stream_file(tmp_path / "feed", list(quotes))
            if replay:
                run_query()
                delete_last_commit(tmp_path / "progress")
            return run_query()

        return sink, run_batch

    return make_monitor


def test_closed_window_is_written_once_and_evicted_from_state(spark, monitor):
    table, run_batch = monitor(start_closed_windows)

    def read_output():
        return read_closed_windows(spark, table).select("window_start", "sample_size")

    run_batch([quote(0.5), quote(1.999)])
    assert read_output().isEmpty()
    run_batch([quote(0.6), quote(2, symbol="BBB")], replay=True)
    query = run_batch([quote(0.7)])
    assert collect_rows(read_output()) == [(at(0), 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("second", [0, -5, -9_000_000_000])
def test_first_quote_is_not_late_regardless_of_event_time(spark, monitor, second):
    table, run_batch = monitor(start_closed_windows)
    run_batch([quote(0, ts_ns=second * 10**9), quote(1)])
    starts = collect_rows(read_closed_windows(spark, table).select("window_start"))
    assert starts == [(EPOCH + timedelta(seconds=second),)]


@pytest.mark.parametrize("tables", ["recording", "awkward"])
def test_closed_windows_drop_only_late_quotes(spark, request, tables):
    folder = request.getfixturevalue(tables)
    quotes = filter_identified(FEED_QUOTES.read(spark, folder))
    on_time_counts, max_second = Counter(), -(2**63)
    for row in (
        quotes.orderBy("received_at", "quote_id").select("symbol", "ts_ns").collect()
    ):
        second = row.ts_ns // 10**9
        on_time_counts[row.symbol, second] += max_second < second + 2
        max_second = max(max_second, second)

    def index_by_window(stats):
        return {
            (row[0], to_epoch_nanos(row[1]) // 10**9): row
            for row in collect_rows(stats)
        }

    result = stream_spread_closed_windows(spark, folder)
    stream_stats = index_by_window(result)
    batch_stats = index_by_window(compute_spread_stats(quotes, ["symbol"]))
    closed_keys = {key for key in batch_stats if key[1] + 2 <= max_second}
    assert len(stream_stats) == result.count()
    assert (
        {key for key in closed_keys if on_time_counts[key]}
        <= set(stream_stats)
        <= closed_keys
    )
    assert all(
        on_time_counts[key] <= row[-1] <= batch_stats[key][-1]
        for key, row in stream_stats.items()
    )
    complete_keys = [
        key for key, row in stream_stats.items() if row[-1] == batch_stats[key][-1]
    ]
    assert_same_rows(
        map(stream_stats.get, complete_keys), map(batch_stats.get, complete_keys)
    )


def test_duplicates_count_once_across_batches_restarts_and_replays(monitor):
    store, run_batch = monitor(
        distinct_stats.start_distinct_stats, distinct_stats.PARTIAL_SECOND_STATS
    )
    originals = [quote(0), quote(0, conditions=[]), quote(1, ask=NAN, tape=None)]
    run_batch(originals * 2)
    run_batch([*originals, quote(0, ask=101.0, conditions=None)], replay=True)
    assert_same_rows(
        distinct_stats.read_distinct_stats(store),
        [("AAA", at(0), 0.25, 1.0, 0.5, 3), ("AAA", at(1), NAN, NAN, NAN, 1)],
    )


def test_watermark_bounds_deduplication_state(monitor, configure):
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", True)
    start_query = distinct_stats.start_distinct_stats
    layout = distinct_stats.PARTIAL_SECOND_STATS
    store, run_batch = monitor(start_query, layout, lateness_seconds=10)
    run_batch([quote(0), quote(100)])
    query = run_batch([quote(0), quote(100)])
    assert [
        row[-1] for row in collect_rows(distinct_stats.read_distinct_stats(store))
    ] == [1, 1]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_quote_updates_sliding_average_of_per_second_means(monitor):
    store, run_batch = monitor(
        live_tables.start_sliding_average, live_tables.SLIDING_AVERAGES
    )
    run_batch([quote(0, ask=101.0), quote(14, ask=104.0)])
    run_batch([quote(0.5, ask=103.0), quote(1, ask=NAN)])
    stats_by_start = {
        -10: (2.0, 1, 2),
        -5: (2.0, 1, 2),
        0: (3.0, 2, 3),
        5: (4.0, 1, 1),
        10: (4.0, 1, 1),
    }
    expected = [("AAA", at(start), *stats) for start, stats in stats_by_start.items()]
    assert_same_rows(store.read().drop("batch_id"), expected)


def test_watermark_closes_sliding_windows(monitor):
    start_query = live_tables.start_sliding_average
    layout = live_tables.SLIDING_AVERAGES
    store, run_batch = monitor(start_query, layout, lateness_seconds=1)
    run_batch([quote(0), quote(100)])
    query = run_batch([quote(1)])
    assert collect_rows(store.read().select("n_quotes")) == [(1,)] * 6
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


@pytest.mark.parametrize(("lateness", "expected"), [(None, "both"), (1, "topic")])
def test_feed_comparison_updates_window_within_allowed_lateness(
    monitor, tmp_path, lateness, expected
):
    records = [record(encode_payload(quote(second))) for second in (0, 100)]
    topic = FolderTopic(
        write_stream_file(tmp_path / "topic", records, TOPIC_RECORD_SCHEMA)
    )

    def start_query(feed, store, checkpoint):
        return live_tables.start_feed_comparison(
            feed, topic, "AAA", store, checkpoint, lateness
        )

    store, run_batch = monitor(start_query, live_tables.FEED_COMPARISON)
    run_batch([quote(50)])
    run_batch([quote(0)])
    actual = store.read().select("window_start", "seen_in")
    assert_same_rows(actual, [(at(0), expected), (at(50), "feed"), (at(100), "topic")])


@pytest.mark.parametrize(
    ("low", "lateness", "expected"),
    [(0.125, None, 2.0), (0.125, 1, 1.0), (-0.375, None, None)],
)
def test_spread_ratio_compares_each_minute_to_baseline(
    spark, monitor, low, lateness, expected
):
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": EPOCH}
    subscriptions = make_df(spark, [subscription], SUBSCRIPTION_SCHEMA)
    history = [point(-3, low), point(-2, NAN), point(-1, 0.375), point(0, 9.0)]
    baselines = live_tables.compute_baseline_spreads(
        make_df(spark, history, POINT_WRITE_SCHEMA), at(0)
    )

    def start_query(feed, store, checkpoint):
        return live_tables.start_spread_ratios(
            feed, subscriptions, baselines, store, checkpoint, lateness
        )

    store, run_batch = monitor(start_query, live_tables.SPREAD_RATIOS)
    run_batch([quote(0), quote(120)])
    run_batch([quote(1, ask=100.75)])
    assert collect_rows(store.read(until=at(60)).select("spread_ratio")) == [
        (expected,)
    ]


def test_late_quote_does_not_overwrite_latest_quote(monitor):
    store, run_batch = monitor(
        live_tables.start_latest_quotes, live_tables.LATEST_QUOTES
    )
    run_batch([quote(5, quote_id=2, bid_size=None), quote(5, quote_id=1)])
    run_batch([quote(4, quote_id=3), quote(6, ask=0.0)], replay=True)
    assert collect_rows(store.read().select("quote_id", "bid_size", "n_quotes")) == [
        (2, None, 3)
    ]


def test_late_quote_merges_two_runs_into_burst_across_hour_boundary(monitor):
    store, run_batch = monitor(bursts.start_burst_detector, bursts.QUOTE_RUNS_LAYOUT)
    run_batch(map(quote, [-5, -4, -3, -2, -1, 1, 2, 3, 4, 5.000001]))
    assert bursts.read_bursts(store).isEmpty()
    run_batch([quote(0, ask=NAN)], replay=True)
    assert collect_rows(bursts.read_bursts(store)) == [
        ("AAA", at(-5), at(4), 10, 0.25, 0.25)
    ]


def test_bursts_are_stored_fully_merged_regardless_of_batching(monitor):
    store, run_batch = monitor(bursts.start_burst_detector, bursts.QUOTE_RUNS_LAYOUT)
    runs = [
        range(-4_000, 4_000),
        range(4_001, 4_011),
        range(7_195, 7_204),
        range(90_000, 90_020),
    ]
    seconds = [second for run in runs for second in run]
    random.Random(0).shuffle(seconds)
    run_batch(map(quote, seconds[:7_000]))
    store.compact()
    run_batch(map(quote, seconds[7_000:]), replay=True)
    run_batch([quote(1_800.5, ask=101.0)])
    assert store.versions().filter("batch_id = 2").count() == 1
    assert_same_rows(
        bursts.read_bursts(store, since=at(3_000)).drop("symbol", "min_spread"),
        [
            (at(-4_000), at(3_999), 8_001, 1.0),
            (at(4_001), at(4_010), 10, 0.25),
            (at(90_000), at(90_019), 20, 0.25),
        ],
    )


parametrize_ordered_monitors = pytest.mark.parametrize(
    ("start", "layout"),
    [
        (alerts.start_wide_spread_alerts, alerts.ALERTS_LAYOUT),
        (silences.start_silence_monitor, silences.SILENCES),
    ],
)


@parametrize_ordered_monitors
def test_backlog_of_interleaved_files_is_one_batch_without_rate_limit(
    spark, tmp_path, start, layout
):
    for first_step, ask in enumerate([101.0, 100.1]):
        quotes = [
            quote(40 * step, ask=ask, quote_id=step) for step in range(first_step, 6, 2)
        ]
        write_stream_file(tmp_path / "feed", quotes)
    feed = Feed(str(tmp_path / "feed")).stream(spark)
    source = feed._jdf.queryExecution().analyzed().dataSource()
    assert "pertrigger" not in source.options().toString().lower()
    store = Store(spark, str(tmp_path / "out"), layout)
    start(feed, store, str(tmp_path / "progress")).awaitTermination()
    assert store.read().count() == (6 if layout is alerts.ALERTS_LAYOUT else 0)


@parametrize_ordered_monitors
@pytest.mark.parametrize(
    ("arrival", "complaint"), [(at(5), "after later"), (None, "has no")]
)
def test_out_of_order_batch_is_rejected_before_writing(
    monitor, start, layout, arrival, complaint
):
    store, run_batch = monitor(start, layout)
    run_batch([quote(0), quote(10)])
    with pytest.raises(StreamingQueryException, match=complaint):
        run_batch([quote(20, ask=101.0, received_at=arrival), quote(500)])
    assert store.read().isEmpty()


def test_arrival_that_contradicts_reported_silence_is_rejected(monitor):
    _, run_batch = monitor(silences.start_silence_monitor, silences.SILENCES)
    run_batch([quote(0), quote(100, symbol="BBB")])
    with pytest.raises(StreamingQueryException, match="after later"):
        run_batch([quote(60)])


def test_alert_state_persists_across_batches_and_replays(monitor):
    store, run_batch = monitor(alerts.start_wide_spread_alerts, alerts.ALERTS_LAYOUT)
    narrow, medium, wide = 100.1, 100.4, 101.0
    run_batch([quote(0, ask=narrow), quote(1, ask=wide), quote(2, ask=medium)])
    run_batch([quote(3, ask=wide, symbol="BBB"), quote(4, ask=medium)], replay=True)
    stale = quote(3.5, ask=narrow, received_at=at(5))
    run_batch(
        [
            stale,
            quote(6, ask=wide),
            quote(7, ask=narrow),
            quote(8, ask=wide, symbol="BBB"),
        ]
    )
    assert_same_rows(
        store.read().select("symbol", "received_at", "alert"),
        [("AAA", at(1), "raised"), ("BBB", at(3), "raised"), ("AAA", at(7), "cleared")],
    )


def test_spread_equal_to_threshold_does_not_change_alert_state(monitor):
    store, run_batch = monitor(alerts.start_wide_spread_alerts, alerts.ALERTS_LAYOUT)
    half_spreads = [0.25, 0.26, 0.125, 0.12]
    run_batch(
        quote(second, 100 - half, 100 + half)
        for second, half in enumerate(half_spreads)
    )
    assert_same_rows(
        store.read().select("bps", "alert"), [(52.0, "raised"), (24.0, "cleared")]
    )


def test_silence_is_reported_once_while_open_and_again_when_it_ends(monitor, tmp_path):
    store, run_batch = monitor(silences.start_silence_monitor, silences.SILENCES)
    run_batch([quote(0), quote(60, symbol="BBB")])
    assert store.read().isEmpty()
    run_batch([quote(61, symbol="BBB")])
    run_batch([quote(62, symbol="BBB")])
    assert collect_rows(store.versions().drop("batch_id")) == [("AAA", at(0), None)]
    run_batch([quote(70)], replay=True)
    assert collect_rows(store.read().drop("batch_id")) == [("AAA", at(0), at(70))]
    assert {folder.name for folder in tmp_path.glob("progress/carried/*")} == {"2", "3"}
