"""Helpers for Spark session configuration, shared storage, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotegauge.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Unlike Spark's default timestamp encoding, this one lets time filters skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class TuningThreshold:
    """A size threshold that selects an execution strategy without affecting results.

    The Spark setting ``key`` overrides the default.
    """

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


MIN_SLICE_ROWS = TuningThreshold("spark.quotegauge.minSliceRows", 20_000)
MAX_BROADCAST_BYTES = TuningThreshold("spark.quotegauge.maxBroadcastBytes", 32 * 2**20)
MAX_TASK_GROUP_ROWS = TuningThreshold("spark.quotegauge.maxTaskGroupRows", 500_000)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session in UTC. The master and cluster size are left to the launcher."""
    config = {
        "spark.app.name": "quotegauge",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every expression would slow down each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **PARQUET_SETTINGS,
        **(settings or {}),
    }
    return SparkSession.builder.config(map=config).getOrCreate()


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply settings not already set on the session for the duration of the block."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overridden_settings(spark, missing_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotegauge-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def create_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new shared subdirectory that is deleted on process exit."""
    temp_dir = f"{get_shared_dir(spark)}/quotegauge/{uuid.uuid4().hex}"
    filesystem.ensure_dir(spark, temp_dir)
    filesystem.delete_created_path_on_exit(spark, temp_dir)
    return f"{temp_dir}/{label}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
