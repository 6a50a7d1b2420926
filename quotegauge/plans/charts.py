"""Plans that query, smooth and analyze the stored time series."""

from pyspark.sql import DataFrame, SparkSession

from quotegauge import defaults
from quotegauge.jobs import dashboard
from quotegauge.operators import exponential, series, smoothing
from quotegauge.plans import shared_sql as sql
from quotegauge.plans.parameters import AS_OF, INCIDENT_TIME, RECORDING_START
from quotegauge.sources.tables import POINT_WRITES, read_latest_points

_MEAN_SPREADS = f"""(
    SELECT measurement, point_time, avg_spread, epoch_us(point_time) AS us
    FROM {sql.POINTS} WHERE isfinite(avg_spread))"""

_METRIC_VALUES = f"""(
    UNPIVOT (SELECT * REPLACE (sample_size::DOUBLE AS sample_size) FROM {sql.POINTS}
             WHERE measurement = '{defaults.MEASUREMENT}')
    ON min_spread, max_spread, avg_spread, sample_size INTO NAME metric VALUE metric_value)"""

_TRAILING_15S_WINDOW = (
    "ORDER BY epoch_us(point_time) RANGE BETWEEN 14999999 PRECEDING AND CURRENT ROW"
)

SMOOTHED_METRICS_SQL = f"""
SELECT metric, point_time, metric_value AS raw_value,
       avg(metric_value) OVER (PARTITION BY metric {_TRAILING_15S_WINDOW}) AS moving_avg,
       avg(metric_value) OVER (PARTITION BY metric, {sql.bucket("point_time", 15)}) AS bucket_avg
FROM {_METRIC_VALUES}
WHERE isfinite(metric_value) AND point_time >= {sql.timestamp_literal(AS_OF)} - INTERVAL 30 DAYS
"""


def dashboard_smoothed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default measurement's retained metrics, raw and smoothed over 15 seconds."""
    return dashboard.smoothed_view(spark, POINT_WRITES.path(folder), AS_OF)


SELECTED_METRICS_SQL = f"""
SELECT point_time, metric, metric_value FROM {_METRIC_VALUES}
WHERE metric <> 'min_spread'
  AND point_time >= {sql.timestamp_literal(RECORDING_START)} AND point_time < {sql.timestamp_literal(INCIDENT_TIME)}
"""


def metric_select_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return three raw metrics of the default measurement, from recording start to the incident."""
    metrics = ("max_spread", "avg_spread", "sample_size")
    store_path = POINT_WRITES.path(folder)
    return dashboard.raw_view(
        spark, store_path, metrics=metrics, since=RECORDING_START, until=INCIDENT_TIME
    )


def _means_sql(prefix: str, over_clause: str = "") -> str:
    metrics = ("min_spread", "max_spread", "avg_spread", "sample_size")
    return ", ".join(
        f"avg({sql.finite_or_null(name)}) {over_clause} AS {prefix}_{name}"
        for name in metrics
    )


MOVING_AVERAGES_SQL = f"""
SELECT measurement, point_time, count(*) OVER frame AS n_points, {_means_sql("ma", "OVER frame")}
FROM {sql.POINTS} WINDOW frame AS (PARTITION BY measurement {_TRAILING_15S_WINDOW})
"""


def moving_average_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 15-second moving average of each metric per series."""
    return smoothing.compute_moving_averages(read_latest_points(spark, folder))


BUCKET_MEANS_SQL = f"""
SELECT measurement, {sql.bucket("point_time", 15)} AS bucket_start, count(*) AS n_points,
       {_means_sql("mean")}
FROM {sql.POINTS} GROUP BY 1, 2
"""


def downsample_mean_15s(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series by averaging its metrics over 15-second buckets."""
    return smoothing.downsample(read_latest_points(spark, folder))


FILLED_SERIES_SQL = f"""
WITH pairs AS (
    SELECT *, lead(us) OVER series AS next_us, lead(avg_spread) OVER series AS next_spread
    FROM {_MEAN_SPREADS} WINDOW series AS (PARTITION BY measurement ORDER BY us)),
fills AS (
    SELECT *, unnest(range(({sql.floor_div("us", 10**6)} + 1) * 1000000, next_us, 1000000)) AS fill
    FROM pairs WHERE next_us - us <= 60000000)
SELECT measurement, point_time, false AS is_filled, avg_spread AS held_spread,
       avg_spread AS linear_spread
FROM pairs
UNION ALL
SELECT measurement, make_timestamp(fill), true, avg_spread,
       avg_spread + (next_spread - avg_spread) * (fill - us) / (next_us - us)
FROM fills
"""


def store_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill gaps of up to one minute in each series at one-second resolution."""
    return series.fill_gaps(read_latest_points(spark, folder))


EXTREME_POINTS_SQL = f"""
SELECT measurement, point_time, {sql.bucket("point_time", 300)} AS bucket_start, avg_spread,
       row_number() OVER (bucket ORDER BY us) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY us DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY avg_spread, us) = 1 AS is_lowest,
       row_number() OVER (bucket ORDER BY avg_spread DESC, us) = 1 AS is_highest
FROM {_MEAN_SPREADS}
WINDOW bucket AS (PARTITION BY measurement, {sql.bucket("point_time", 300)})
QUALIFY is_first OR is_last OR is_lowest OR is_highest
"""


def chart_extreme_points(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series to its first, last, min and max points per five-minute bucket (M4)."""
    return series.select_extreme_points(read_latest_points(spark, folder))


SPIKE_POINTS_SQL = f"""
WITH baselines AS (
    SELECT measurement, point_time, avg_spread, count(*) OVER earlier AS baseline_points,
           avg(avg_spread) OVER earlier AS baseline_mean,
           stddev_samp(avg_spread) OVER earlier AS baseline_sd
    FROM {_MEAN_SPREADS}
    WINDOW earlier AS (
        PARTITION BY measurement ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING))
SELECT *, (avg_spread - baseline_mean) / baseline_sd AS z_score FROM baselines
WHERE baseline_points >= 10 AND baseline_sd > 1e-6 AND round(z_score, 6) > 3
"""


def spread_spike_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spread spikes by z-score against each series' trailing five-minute baseline."""
    return series.detect_spikes(read_latest_points(spark, folder))


AUTOCORRELATION_SQL = f"""
WITH kept AS (SELECT * FROM {_MEAN_SPREADS} WHERE avg_spread >= 0),
lagged AS (SELECT *, unnest([1, 5, 15, 60, 300]) AS lag_seconds FROM kept)
SELECT a.measurement, lag_seconds, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND least(stddev_pop(a.avg_spread), stddev_pop(b.avg_spread)) >= 1e-9
            THEN corr(a.avg_spread, b.avg_spread) END AS correlation
FROM lagged a JOIN kept b ON a.measurement = b.measurement AND b.us = a.us + lag_seconds * 1000000
GROUP BY 1, 2
"""


def spread_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spread autocorrelation per series at lags from one second to five minutes."""
    return series.compute_autocorrelation(read_latest_points(spark, folder))


def spread_ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' exponentially weighted moving average with a 15-second half-life."""
    return exponential.compute_ewma(read_latest_points(spark, folder))
