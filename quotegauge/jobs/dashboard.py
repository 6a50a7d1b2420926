"""Dashboard queries that return chart data for a single measurement."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotegauge import defaults
from quotegauge.functions.clock import as_utc
from quotegauge.operators.series import unpivot_metrics
from quotegauge.operators.smoothing import smooth_metrics
from quotegauge.operators.versions import get_latest_versions
from quotegauge.schemas import METRICS
from quotegauge.sources.store import read_point_writes


def _read_series(
    spark: SparkSession,
    store_path: str,
    measurement: str,
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    writes = read_point_writes(spark, store_path, since, until)
    return get_latest_versions(writes.filter(col("measurement") == measurement))


def raw_view(
    spark: SparkSession,
    store_path: str,
    measurement: str = defaults.MEASUREMENT,
    metrics: Sequence[str] = METRICS,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return raw values of ``metrics`` in ``[since, until)``, one row per timestamp and metric."""
    points = _read_series(spark, store_path, measurement, since, until)
    return unpivot_metrics(points, metrics).drop("measurement")


def smoothed_view(
    spark: SparkSession,
    store_path: str,
    as_of: datetime,
    measurement: str = defaults.MEASUREMENT,
    metrics: Sequence[str] = METRICS,
    period_seconds: int = defaults.SMOOTHING_SECONDS,
    retention: timedelta = defaults.RETENTION,
) -> DataFrame:
    """Return raw and smoothed ``metrics``. Expired points are excluded even before compaction."""
    points = _read_series(
        spark, store_path, measurement, as_utc(as_of) - retention, None
    )
    return smooth_metrics(points, metrics, period_seconds).drop("measurement")
