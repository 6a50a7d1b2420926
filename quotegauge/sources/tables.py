"""Batch and streaming readers for the recorded Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quotegauge import schemas
from quotegauge.operators.versions import get_latest_versions
from quotegauge.sources.file_streams import stream_files


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that Catalyst optimizes as an empty relation."""
    schema = StructType.fromDDL(schema_ddl)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).filter(lit(False)).select(*null_cols)


@dataclass(frozen=True)
class Table:
    """A table stored as ``<name>.parquet`` in a recording's directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_files(spark, self.path(data_dir), self.schema)


FEED_QUOTES = Table("feed_quotes", schemas.FEED_QUOTE_SCHEMA)
TOPIC_RECORDS = Table("topic_records", schemas.TOPIC_RECORD_SCHEMA)
POINT_WRITES = Table("point_writes", schemas.POINT_WRITE_SCHEMA)
POINT_LINES = Table("point_lines", schemas.POINT_LINE_SCHEMA)
SUBSCRIPTIONS = Table("subscriptions", schemas.SUBSCRIPTION_SCHEMA)
# A second recording, in which the writes were computed from the quotes.
PAIRED_QUOTES = Table("paired_quotes", schemas.FEED_QUOTE_SCHEMA)
PAIRED_WRITES = Table("paired_writes", schemas.POINT_WRITE_SCHEMA)

ALL_TABLES = (
    FEED_QUOTES,
    TOPIC_RECORDS,
    POINT_WRITES,
    POINT_LINES,
    SUBSCRIPTIONS,
    PAIRED_QUOTES,
    PAIRED_WRITES,
)


def read_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each point from the recording's write log."""
    return get_latest_versions(POINT_WRITES.read(spark, data_dir))
