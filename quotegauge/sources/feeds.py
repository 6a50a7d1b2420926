"""Streaming source for quote files that a feed client writes to a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotegauge.schemas import CAPTURED_QUOTE_SCHEMA, FEED_QUOTE_SCHEMA
from quotegauge.sources.file_streams import stream_files


@dataclass(frozen=True)
class Feed:
    """A directory of Parquet or JSON quote files. ``options`` are passed to Spark's file source.

    ``parquet`` files follow ``FEED_QUOTE_SCHEMA``. ``json`` capture files hold one quote per line,
    partitioned by ``capture_date=YYYY-MM-DD``; malformed lines yield nulls. A line may include its
    arrival time as ``received_at`` in ISO format, which the alert and silence monitors require.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in ("parquet", "json"):
            raise ValueError(f"unknown feed format {self.format!r}")

    def stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "parquet":
            return stream_files(
                spark, self.path, FEED_QUOTE_SCHEMA, self.format, self.options
            )
        schema = StructType(list(CAPTURED_QUOTE_SCHEMA)).add("capture_date", "date")
        quotes = stream_files(spark, self.path, schema, self.format, self.options)
        return quotes.withColumnRenamed("timestamp", "ts_ns")
