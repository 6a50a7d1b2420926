"""Shared helpers for starting streaming queries."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotegauge.session import (
    PARQUET_SETTINGS,
    use_default_settings,
    overridden_settings,
)
from quotegauge.sources import filesystem
from quotegauge.sources.file_streams import validate_output_checkpoint
from quotegauge.sources.store import BatchWriter

# Accepting late quotes means retaining every window, so state is stored in RocksDB rather than on
# the heap. With changelog checkpointing, each batch persists only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


class UpsertSink(Protocol):
    """A sink with last-write-wins semantics per key."""

    def batch_writer(self) -> BatchWriter:
        """Return a function that writes one micro-batch."""


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ``writer``, resuming from any existing checkpoint in ``checkpoint_dir``.

    With a ``trigger_interval``, such as ``"1 second"``, the query runs until it is stopped.
    Otherwise, it processes the currently available input and terminates.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    local_settings = (
        _LOCAL_CHECKPOINT_SETTINGS if filesystem.is_local(spark, checkpoint_dir) else {}
    )
    with use_default_settings(
        spark, _STATE_STORE_SETTINGS | PARQUET_SETTINGS | local_settings
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch_query(
    df: DataFrame,
    process_batch: BatchWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Pass each micro-batch of ``df`` to ``process_batch``, which must be idempotent."""

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE), but the stateful part is already
        # planned. With AQE, a small batch is written as one file rather than one per partition.
        with overridden_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_with_aqe)
    return start_query(df.sparkSession, writer, checkpoint_dir, trigger_interval)


def start_upsert_query(
    df: DataFrame,
    sink: UpsertSink,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Upsert each micro-batch of a streaming aggregate into ``sink``."""
    return start_foreach_batch_query(
        df, sink.batch_writer(), checkpoint_dir, trigger_interval, output_mode
    )


def start_append_query(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once to a Parquet table, using Spark's file sink."""
    validate_output_checkpoint(df.sparkSession, path, checkpoint_dir)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return start_query(df.sparkSession, writer, checkpoint_dir, trigger_interval)
