"""Smooth stored series. Points are equally weighted; null and non-finite values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from quotegauge import defaults
from quotegauge.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_to_period,
    truncate_timestamp,
)
from quotegauge.functions.numbers import finite_or_null
from quotegauge.operators.chunks import (
    CHUNK_COL,
    chunk_window,
    assign_chunks,
    is_primary_row,
)
from quotegauge.operators.series import validate_metrics
from quotegauge.schemas import METRICS, POINT_KEY


def _trailing_window(period_seconds: int) -> WindowSpec:
    return chunk_window().rangeBetween(
        1 - period_seconds * MICROS_PER_SECOND, Window.currentRow
    )


def compute_moving_averages(
    points: DataFrame, period_seconds: int = defaults.SMOOTHING_SECONDS
) -> DataFrame:
    """Compute the trailing moving average of every metric at each point."""
    window = _trailing_window(period_seconds)
    moving_avgs = {
        f"ma_{metric}": avg(finite_or_null(metric)).over(window) for metric in METRICS
    }
    window_aggs = {"n_points": count("*").over(window), **moving_avgs}
    smoothed = assign_chunks(points, back_seconds=period_seconds).withColumns(
        window_aggs
    )
    return smoothed.filter(is_primary_row()).select(*POINT_KEY, *window_aggs)


def downsample(
    points: DataFrame, period_seconds: int = defaults.SMOOTHING_SECONDS
) -> DataFrame:
    """Average every metric per epoch-aligned time bucket, omitting empty buckets."""
    bucket = truncate_timestamp("point_time", period_seconds).alias("bucket_start")
    means = [avg(finite_or_null(metric)).alias(f"mean_{metric}") for metric in METRICS]
    return points.groupBy("measurement", bucket).agg(
        count("*").alias("n_points"), *means
    )


def smooth_metrics(
    points: DataFrame,
    metrics: Sequence[str] = METRICS,
    period_seconds: int = defaults.SMOOTHING_SECONDS,
) -> DataFrame:
    """Return one row per point and finite metric value, with its moving and bucket averages.

    Both averages share one shuffle, and the metrics are unpivoted only after it.
    """
    bucket_window = Window.partitionBy("measurement", CHUNK_COL, "bucket")
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            finite_or_null(col(metric).cast("double")).alias("raw_value"),
            avg(finite_or_null(metric))
            .over(_trailing_window(period_seconds))
            .alias("moving_avg"),
            avg(finite_or_null(metric)).over(bucket_window).alias("bucket_avg"),
        )
        for metric in validate_metrics(metrics)
    ]
    return (
        assign_chunks(points, back_seconds=period_seconds)
        .repartition("measurement", CHUNK_COL)
        .withColumn("bucket", timestamp_to_period("point_time", period_seconds))
        .withColumn("views", array(*metric_structs))
        .filter(is_primary_row())
        .select(*POINT_KEY, inline("views"))
        .filter(col("raw_value").isNotNull())
        .select(
            "measurement",
            "metric",
            "point_time",
            "raw_value",
            "moving_avg",
            "bucket_avg",
        )
    )
