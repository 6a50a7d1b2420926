"""Helpers for file-based streaming sources and sinks."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotegauge.sources import filesystem

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")

# By default Spark ignores files over a week older than the newest, which can drop late arrivals.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream. ``options`` are passed to the file source.

    Each micro-batch reads all new files. Capping batches with ``maxBytesPerTrigger`` splits a
    backlog by file modification time, which may not match row order; do that only for jobs
    that have no watermark and don't depend on order.
    """
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = (
            parent_dir
            + separator
            + "{"
            + _GLOB_CHARACTER.sub(r"\\\g<0>", filename)
            + "}"
        )
    reader_options = {"maxFileAge": _MAX_FILE_AGE, **(options or {})}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(path)
    )


def validate_output_checkpoint(
    spark: SparkSession, output_dir: str, checkpoint_dir: str
) -> None:
    """Reject existing output that has no checkpoint, for sinks that deduplicate by batch ID.

    A new query would restart batch IDs at zero, so its first batches would be mistaken for replays.
    """
    if filesystem.list_dir(spark, output_dir) and not filesystem.list_dir(
        spark, checkpoint_dir
    ):
        raise ValueError(
            f"{output_dir} was written by another run; use its progress or a new folder"
        )
