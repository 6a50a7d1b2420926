"""Tests for batch and streaming spread aggregation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotegauge.operators.quotes import filter_symbols
from quotegauge.operators.spread_stats import (
    compute_spread_series,
    compute_spread_stats,
)
from quotegauge.schemas import (
    POINT_WRITE_SCHEMA,
    SUBSCRIPTION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from quotegauge.sources.feeds import Feed
from quotegauge.sources.store import Store
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming.spread_job import (
    SUBSCRIPTION_POINTS,
    SpreadJobConfig,
    read_starting_offsets,
    start_replay,
    start_spread_job,
    start_subscription_job,
)
from tests.builders import (
    NAN,
    T0,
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

QUOTES = [
    quote(0.1),
    quote(0.9, ask=100.75),
    quote(0.5, 200.0, 202.0, symbol="BBB"),
    quote(1.0, ask=100.0),
    quote(1.5, 100.5, 100.0),
    quote(1.7, ask=None),
    quote(2.2, None, None),
    quote(4.0, ask=100.5),
    quote(4.0, ask=100.5),
    quote(5.0, ask=0.0),
    quote(6.0),
    quote(6.1, ask=NAN),
    quote(None, ask=101.0),
]


def test_counts_all_timestamped_quotes_regardless_of_price(spark):
    assert_same_rows(
        compute_spread_stats(filter_symbols(make_df(spark, QUOTES), "AAA")),
        [
            (at(0), 0.25, 0.75, 0.5, 2),
            (at(1), -0.5, 0.0, -0.25, 3),
            (at(2), None, None, None, 1),
            (at(4), 0.5, 0.5, 0.5, 2),
            (at(5), -100.0, -100.0, -100.0, 1),
            (at(6), 0.25, NAN, NAN, 2),
        ],
    )


def test_aggregates_across_symbols_unless_grouped_by_symbol(spark):
    assert collect_rows(compute_spread_stats(make_df(spark, QUOTES[:3]))) == [
        (at(0), 0.25, 2.0, 1.0, 3)
    ]
    assert compute_spread_stats(make_df(spark, QUOTES[:3]), ["symbol"]).count() == 2


@pytest.mark.parametrize(
    "ts_ns", [to_epoch_nanos(T0) + 999_999_999, -1, 2**63 - 1, -(2**63)]
)
def test_nanosecond_timestamps_are_floored_to_window_start(spark, ts_ns):
    quotes_df = make_df(spark, [quote(0, ts_ns=ts_ns)])
    [(event_time, window_start)] = collect_rows(
        compute_spread_series(quotes_df).select("event_time", "window_start")
    )
    assert (to_epoch_nanos(event_time), to_epoch_nanos(window_start)) == (
        ts_ns // 10**3 * 10**3,
        ts_ns // 10**9 * 10**9,
    )
    assert collect_rows(compute_spread_stats(quotes_df))[0][0] == window_start


class SpreadJobHarness:
    """Run the spread job from a file-based topic to a store, restarting for each input batch."""

    def __init__(self, spark, folder, job=SpreadJobConfig("desk")):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.store = Store(spark, str(folder / "store"))
        self.progress = folder / "progress"

    def run(self):
        topic = FolderTopic(str(self.folder / "topic"))
        query = start_spread_job(
            self.spark, topic, self.store, str(self.progress), self.job
        )
        query.awaitTermination()
        return query

    def deliver(self, quotes):
        write_stream_file(
            self.folder / "topic",
            [record(encode_payload(row)) for row in quotes],
            TOPIC_RECORD_SCHEMA,
        )
        return self.run()


def get_sample_sizes(points_df) -> dict[float, int]:
    rows = collect_rows(points_df.select("point_time", "sample_size"))
    return {
        (point_time - T0).total_seconds(): sample_size
        for point_time, sample_size in rows
    }


@pytest.mark.parametrize(
    ("mode", "lateness", "expected", "state_rows"),
    [
        ("complete", 1, {0: 3, 1: 1, 5: 2, 6: 1}, 4),
        ("update", None, {0: 3, 1: 1, 5: 2, 6: 1}, 4),
        ("update", 1, {0: 2, 1: 1, 5: 2, 6: 1}, 2),
        ("append", 1, {0: 2, 1: 1}, 2),
    ],
)
def test_late_data_by_output_mode_and_watermark(
    spark, tmp_path, mode, lateness, expected, state_rows
):
    harness = SpreadJobHarness(
        spark, tmp_path, SpreadJobConfig(lateness_seconds=lateness, output_mode=mode)
    )
    harness.deliver(map(quote, [0.1, 0.9, 1.0, 5.0, 6.0]))
    query = harness.deliver(map(quote, [0.5, 5.5]))
    assert get_sample_sizes(harness.store.read()) == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == state_rows


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_micro_batch_writes_only_changed_windows(spark, tmp_path, mode):
    harness = SpreadJobHarness(spark, tmp_path, SpreadJobConfig(output_mode=mode))
    harness.deliver(map(quote, [0, 1, 2]))
    harness.deliver(map(quote, [1.5]))
    assert get_sample_sizes(harness.store.versions().filter("batch_id = 1")) == {1: 2}


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_micro_batch_replay_is_idempotent(spark, tmp_path, mode):
    harness = SpreadJobHarness(spark, tmp_path, SpreadJobConfig(output_mode=mode))
    harness.deliver(map(quote, [0, 1]))
    harness.deliver(map(quote, [1, 2]))
    delete_last_commit(harness.progress)
    assert harness.run().lastProgress.numInputRows == 2
    assert get_sample_sizes(harness.store.read()) == {0: 1, 1: 2, 2: 1}
    assert get_sample_sizes(harness.store.versions().filter("batch_id = 2")) == {
        1: 2,
        2: 1,
    }


def test_new_job_supersedes_points_from_previous_runs(spark, tmp_path):
    harness = SpreadJobHarness(spark, tmp_path)
    existing_points = [point(0, size=9, batch=500), point(1, size=9, batch=500)]
    harness.store.append(make_df(spark, existing_points, POINT_WRITE_SCHEMA))
    harness.deliver([quote(0)])
    assert get_sample_sizes(harness.store.read()) == {0: 1, 1: 9}


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.permutations(QUOTES), st.integers(1, len(QUOTES) - 1))
def test_stream_matches_batch_for_any_order_and_split(
    spark, tmp_path_factory, quotes, split_index
):
    harness = SpreadJobHarness(spark, tmp_path_factory.mktemp("split"))
    harness.deliver(quotes[:split_index])
    harness.deliver(quotes[split_index:])
    stored_df = harness.store.read().drop("measurement", "batch_id")
    assert_same_rows(stored_df, compute_spread_stats(make_df(spark, QUOTES)))


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="lateness_seconds"):
        SpreadJobConfig(output_mode="append")
    with pytest.raises(ValueError, match="output_mode"):
        SpreadJobConfig(output_mode="all")


def test_replay_starts_each_partition_at_saved_offset(spark, tmp_path):
    def make_record(partition, offset, msg_seconds):
        payload = encode_payload(quote(10 * partition + offset))
        return record(
            payload, offset, topic_partition=partition, msg_time=at(msg_seconds)
        )

    records = [
        make_record(0, 0, 99),
        make_record(0, 2, 100),
        make_record(0, 3, 98),
        make_record(1, 5, 99),
    ]
    topic = FolderTopic(
        write_stream_file(tmp_path / "topic", records, TOPIC_RECORD_SCHEMA)
    )
    store = Store(spark, str(tmp_path / "store"))
    checkpoint_dir = str(tmp_path / "progress")
    start_replay(spark, topic, at(100), store, checkpoint_dir).awaitTermination()
    assert get_sample_sizes(store.read()) == {2: 1, 3: 1}

    write_stream_file(
        tmp_path / "topic",
        [make_record(1, 6, 101), make_record(2, 0, 101)],
        TOPIC_RECORD_SCHEMA,
    )
    start_replay(spark, topic, at(100), store, checkpoint_dir).awaitTermination()
    assert get_sample_sizes(store.read()) == {2: 1, 3: 1, 16: 1, 20: 1}
    assert_same_rows(read_starting_offsets(spark, checkpoint_dir), [(0, 2), (1, 6)])

    with pytest.raises(ValueError, match="new store"):
        start_replay(spark, topic, at(100), store, str(tmp_path / "other"))


def test_replay_falls_back_to_message_timestamps_without_offsets(spark, tmp_path):
    records = [
        record(
            encode_payload(quote(second)),
            None,
            topic_partition=None,
            msg_time=at(second),
        )
        for second in range(3)
    ]
    topic = FolderTopic(
        write_stream_file(tmp_path / "topic", records, TOPIC_RECORD_SCHEMA)
    )
    store = Store(spark, str(tmp_path / "store"))
    start_replay(
        spark, topic, at(1), store, str(tmp_path / "progress")
    ).awaitTermination()
    assert get_sample_sizes(store.read()) == {1: 1, 2: 1}


def test_subscriptions_filter_by_symbol_and_time_range_across_restarts(spark, tmp_path):
    rows = [
        {"measurement": "always", "symbol": "AAA", "started_at": T0},
        {
            "measurement": "brief",
            "symbol": "AAA",
            "started_at": at(0.25),
            "stopped_at": at(0.75),
        },
    ]
    subscriptions_df = make_df(spark, rows, SUBSCRIPTION_SCHEMA)
    store = Store(spark, str(tmp_path / "store"), SUBSCRIPTION_POINTS)
    for boundary in (0.25, 0.75):
        quotes = [
            quote(boundary),
            quote(0, ts_ns=to_epoch_nanos(at(boundary)) - 1),
            quote(boundary, symbol="aaa"),
        ]
        feed_df = Feed(write_stream_file(tmp_path / "feed", quotes)).stream(spark)
        start_subscription_job(
            feed_df, subscriptions_df, store, str(tmp_path / "job")
        ).awaitTermination()
    counts_df = store.read().select("measurement", "sample_size")
    assert_same_rows(counts_df, [("always", 4), ("brief", 2)])
