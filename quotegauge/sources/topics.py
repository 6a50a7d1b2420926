"""Kafka and file-backed implementations of the topic between ingestion and the spread job."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from quotegauge import defaults
from quotegauge.functions.clock import as_utc
from quotegauge.schemas import TOPIC_RECORD_SCHEMA
from quotegauge.sources.file_streams import validate_output_checkpoint, stream_files


class Topic(Protocol):
    """A log of records matching ``TOPIC_RECORD_SCHEMA``.

    ``skip_to`` is a hint to start each partition at its first record with a timestamp at or after
    that time. Implementations may ignore it.
    """

    def read(self, spark: SparkSession, skip_to: datetime | None = None) -> DataFrame:
        """Read the records published so far as a batch."""

    def subscribe(
        self, spark: SparkSession, skip_to: datetime | None = None
    ) -> DataFrame:
        """Read the records as a stream, starting from the earliest."""

    def publisher(self, payloads: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that publishes each ``msg_value`` as a record with no key.

        ``checkpoint_dir`` is the checkpoint location of the publishing job.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, either published to directly or dumped from a broker.

    Publishing is exactly-once through Spark's file sink, which allows one publisher per directory.
    Partitions and offsets are not assigned, so they are null unless they came from a broker.
    """

    path: str
    name: str = defaults.TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, skip_to: datetime | None = None) -> DataFrame:
        return (
            spark.read.schema(TOPIC_RECORD_SCHEMA)
            .parquet(self.path)
            .filter(col("topic") == self.name)
        )

    def subscribe(
        self, spark: SparkSession, skip_to: datetime | None = None
    ) -> DataFrame:
        records = stream_files(
            spark, self.path, TOPIC_RECORD_SCHEMA, options=self.options
        )
        return records.filter(col("topic") == self.name)

    def publisher(self, payloads: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        validate_output_checkpoint(payloads.sparkSession, self.path, checkpoint_dir)
        records = payloads.select(
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            current_timestamp().alias("msg_time"),
            lit(0).alias("msg_time_type"),
        )
        return records.writeStream.format("parquet").option("path", self.path)


# Maps topic record columns to the columns of Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "topic": "topic",
    "topic_partition": "partition",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
}


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``TOPIC_RECORD_SCHEMA``."""
    return records.select(
        *[col(source).alias(target) for target, source in _KAFKA_COLUMNS.items()]
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. The session needs the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, such as credentials (``kafka.sasl.*``),
    ``maxOffsetsPerTrigger``, or ``minPartitions`` to split a skewed partition across tasks.
    Publishing is at-least-once, so a retried task can produce duplicate records.
    """

    servers: str
    name: str = defaults.TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _source_options(self, skip_to: datetime | None) -> dict[str, str]:
        offset_options = {"startingOffsets": "earliest"}
        if skip_to is not None:
            offset_options = {
                "startingTimestamp": str(int(as_utc(skip_to).timestamp()) * 1_000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**connection_options, **offset_options, **self.options}

    def read(self, spark: SparkSession, skip_to: datetime | None = None) -> DataFrame:
        reader = spark.read.format("kafka").options(**self._source_options(skip_to))
        return from_kafka_columns(reader.load())

    def subscribe(
        self, spark: SparkSession, skip_to: datetime | None = None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self._source_options(skip_to)
        )
        return from_kafka_columns(reader.load())

    def publisher(self, payloads: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        values = payloads.select(col("msg_value").alias("value"))
        return values.writeStream.format("kafka").options(
            **{**connection_options, **self.options}
        )
