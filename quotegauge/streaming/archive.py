"""Archive the topic's quotes in a typed table and quarantine its invalid records.

Both outputs are partitions of one table, so each payload is parsed once and every record is
either archived or quarantined in a single commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.clock import nanos_to_timestamp, utc_date
from quotegauge.operators.payloads import parse_records
from quotegauge.schemas import QUOTE_SCHEMA, QUOTE_DDL
from quotegauge.sources.topics import Topic
from quotegauge.streaming.launch import start_append_query

_OFFSET_COLUMNS = ("topic_partition", "msg_offset")
_ARCHIVE_DDL = (
    f"topic_partition int, msg_offset bigint, {QUOTE_DDL}, "
    "msg_value binary, reason string, status string, date date"
)


def start_archive(
    spark: SparkSession,
    topic: Topic,
    archive_path: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start archiving, with quotes partitioned by event date and rejects by message date."""
    is_rejected = col("reason").isNotNull()
    records = parse_records(topic.subscribe(spark)).select(
        *_OFFSET_COLUMNS,
        *QUOTE_SCHEMA.names,
        when(is_rejected, col("msg_value")).alias("msg_value"),
        "reason",
        when(is_rejected, "quarantined").otherwise("archived").alias("status"),
        utc_date(coalesce(nanos_to_timestamp("ts_ns"), "msg_time")).alias("date"),
    )
    return start_append_query(
        records, archive_path, ["status", "date"], checkpoint_dir, every
    )


def _read_by_status(spark: SparkSession, archive_path: str, status: str) -> DataFrame:
    return (
        spark.read.schema(_ARCHIVE_DDL)
        .parquet(archive_path)
        .filter(col("status") == status)
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived quotes with their topic partition and offset."""
    return _read_by_status(spark, archive_path, "archived").select(
        *_OFFSET_COLUMNS,
        *QUOTE_SCHEMA.names,
        nanos_to_timestamp("ts_ns").alias("event_time"),
        col("date").alias("quote_date"),
    )


def read_quarantine(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the rejected records with their partition, offset, raw payload and rejection reason."""
    rejects = _read_by_status(spark, archive_path, "quarantined")
    return rejects.select(
        *_OFFSET_COLUMNS, "msg_value", "reason", col("date").alias("msg_date")
    )
