"""Import and export jobs: line protocol exports, restores and deduplicated copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotegauge.functions.clock import timestamp_to_nanos, utc_date
from quotegauge.functions.line_protocol import format_point_line
from quotegauge.operators.lines import get_latest_valid_points, parse_lines
from quotegauge.operators.quotes import deduplicate_quotes
from quotegauge.session import cached
from quotegauge.sources.generations import Generations
from quotegauge.sources.store import Store

EXPORT_DECIMALS = 6


def to_line_protocol(
    points: DataFrame, decimals: int | None = EXPORT_DECIMALS
) -> DataFrame:
    """Return each point's key columns and its line protocol record as ``line_text``."""
    return points.select(
        "measurement",
        timestamp_to_nanos("point_time").alias("time_ns"),
        format_point_line(decimals).alias("line_text"),
    )


def export_lines(
    points: DataFrame, export_path: str, decimals: int | None = EXPORT_DECIMALS
) -> str:
    """Write one UTF-8 line per point, replacing the previous export, and return the output path."""
    lines = to_line_protocol(points, decimals).select("line_text")
    return Generations(points.sparkSession, export_path).publish(lines.write.text)


def import_lines(lines: DataFrame, store: Store, quarantine_path: str) -> str:
    """Restore a store from numbered lines and return the path of the rejected lines.

    Keeps the last valid line for each point and uses its ``line_id`` as the ``batch_id``.
    """
    with cached(parse_lines(lines)) as parsed:
        rejected = parsed.filter(col("reason").isNotNull()).select(
            "line_id", "line_text", "reason"
        )
        rejected_path = Generations(lines.sparkSession, quarantine_path).publish(
            rejected.write.parquet
        )
        store.replace(
            get_latest_valid_points(parsed).withColumnRenamed("line_id", "batch_id")
        )
    return rejected_path


def write_deduplicated_quotes(quotes: DataFrame, table_path: str) -> DataFrame:
    """Overwrite ``table_path`` with the deduplicated quotes and return the written table."""
    spark = quotes.sparkSession
    deduplicated = deduplicate_quotes(quotes).withColumn(
        "received_date", utc_date("received_at")
    )
    writer = deduplicated.hint("rebalance", "received_date").write.partitionBy(
        "received_date"
    )
    output_path = Generations(spark, table_path).publish(writer.parquet)
    return spark.read.schema(deduplicated.schema).parquet(output_path)
