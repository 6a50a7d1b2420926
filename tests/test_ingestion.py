"""Tests for exactly-once quote ingestion. Malformed lines and payloads are synthetic."""

import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from quotegauge.operators.payloads import decode_quotes
from quotegauge.schemas import TOPIC_RECORD_SCHEMA
from quotegauge.sources.feeds import Feed
from quotegauge.sources.playback import split_into_batches
from quotegauge.sources.topics import FolderTopic, KafkaTopic
from quotegauge.streaming.archive import read_archive, read_quarantine, start_archive
from quotegauge.streaming.ingestion import (
    read_loaded_quotes,
    start_capture_loader,
    start_ingestion,
)
from tests.builders import (
    T0,
    at,
    write_stream_file,
    delete_last_commit,
    to_epoch_nanos,
    encode_payload,
    quote,
    record,
)
from tests.comparison import assert_same_rows, collect_rows


def test_ingestion_resumes_without_losing_or_duplicating_records(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_ingestion():
        feed = Feed(str(tmp_path / "feed")).stream(spark)
        start_ingestion(
            feed, "AAA", topic, str(tmp_path / "progress")
        ).awaitTermination()

    write_stream_file(tmp_path / "feed", [quote(0), quote(0), quote(1, symbol="AAA ")])
    run_ingestion()
    delete_last_commit(tmp_path / "progress")
    write_stream_file(tmp_path / "feed", [quote(2)])
    run_ingestion()
    timestamps = decode_quotes(topic.read(spark), ())
    assert_same_rows(
        timestamps, [(to_epoch_nanos(at(second)),) for second in (0, 0, 2)]
    )


def test_ingestion_with_new_checkpoint_rejects_existing_topic_folder(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    feed = Feed(write_stream_file(tmp_path / "feed", [quote(0)])).stream(spark)
    start_ingestion(feed, "AAA", topic, str(tmp_path / "progress")).awaitTermination()
    write_stream_file(tmp_path / "feed", [quote(1)])
    with pytest.raises(ValueError, match="another run"):
        start_ingestion(feed, "AAA", topic, str(tmp_path / "new-progress"))


def test_backlog_is_batched_and_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_and_count_batches() -> int:
        feed = Feed(str(feed_dir), options={"maxBytesPerTrigger": "1"}).stream(spark)
        query = start_ingestion(feed, "AAA", topic, str(tmp_path / "progress"))
        query.awaitTermination()
        return len(query.recentProgress)

    for second in range(2):
        write_stream_file(feed_dir, [quote(second)])
    assert run_and_count_batches() == 2
    write_stream_file(feed_dir, [quote(2)])
    for file in feed_dir.iterdir():
        os.utime(file, (T0.timestamp(), T0.timestamp()))
    assert run_and_count_batches() == 1
    assert topic.read(spark).count() == 3


def test_each_capture_file_is_loaded_once(spark, tmp_path):
    captures = tmp_path / "captures"
    table = str(tmp_path / "quotes")
    for day, content in {
        "2024-01-01": encode_payload(quote(0)),
        "2024-01-02": b'{"symbol": "A',
    }.items():
        (captures / f"capture_date={day}").mkdir(parents=True)
        (captures / f"capture_date={day}" / "feed.jsonl").write_bytes(content + b"\n")
        start_capture_loader(
            spark, str(captures), table, str(tmp_path / "job")
        ).awaitTermination()
    loaded = read_loaded_quotes(spark, table).select("symbol", F.day("capture_date"))
    assert_same_rows(loaded, [("AAA", 1), (None, 2)])


def test_every_record_is_archived_or_quarantined_once(spark, tmp_path):
    values = [encode_payload(quote(0)), encode_payload(quote(None)), b"\xff\xfe", None]
    records = [record(value, offset) for offset, value in enumerate(values)]
    records.append(record(values[0], topic="heartbeat"))
    topic = FolderTopic(
        write_stream_file(tmp_path / "topic", records, TOPIC_RECORD_SCHEMA)
    )
    archive = str(tmp_path / "archive")
    for _ in range(2):
        start_archive(
            spark, topic, archive, str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_rows(
        read_archive(spark, archive).select("msg_offset", "event_time")
    ) == [(0, T0)]
    assert_same_rows(
        read_quarantine(spark, archive).drop("msg_date"),
        [
            (0, 1, values[1], "no_time"),
            (0, 2, values[2], "malformed"),
            (0, 3, None, "empty"),
        ],
    )


@pytest.mark.parametrize("values", [[], [None], [5] * 9, [None, *range(20), *[7] * 20]])
def test_batches_contain_every_row_once_and_in_order(spark, values):
    df = spark.range(1).select(explode(lit(values).cast("array<int>")).alias("arrival"))
    batches = [
        [row[0] for row in batch.collect()]
        for batch in split_into_batches(df, "arrival", 4)
    ]

    def sort_nulls_first(arrivals):
        return sorted(arrivals, key=lambda arrival: -1 if arrival is None else arrival)

    assert [
        arrival for batch in batches for arrival in sort_nulls_first(batch)
    ] == sort_nulls_first(values)


@pytest.mark.parametrize("parts", [1, 2, 3])
def test_batches_have_similar_sizes(spark, parts):
    sizes = [
        batch.count() for batch in split_into_batches(spark.range(600), "id", parts)
    ]
    assert sizes == pytest.approx([600 / parts] * parts, rel=0.1)


def test_kafka_subscription_sets_options_and_renames_columns(spark):
    # Mock the Kafka connector, which requires a broker.
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = spark.createDataFrame(
        [], kafka_schema
    )
    topic = KafkaTopic(
        "broker.example.com:9092", options={"maxOffsetsPerTrigger": "10"}
    )

    assert topic.subscribe(session).schema == TOPIC_RECORD_SCHEMA
    session.readStream.format.assert_called_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "raw-data",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    topic.subscribe(session, skip_to=T0)
    assert reader.options.call_args.kwargs["startingTimestamp"] == "1704067200000"


def test_kafka_publisher_sends_values_without_keys(spark):
    payloads = MagicMock()
    KafkaTopic("broker.example.com:9092", "quotes").publisher(payloads, "progress")
    published = spark.createDataFrame([], "msg_value binary").select(
        *payloads.select.call_args.args
    )
    assert published.columns == ["value"]
    writer = payloads.select.return_value.writeStream.format
    writer.assert_called_with("kafka")
    assert writer.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "topic": "quotes",
    }
