"""Filter, downsample, gap-fill and analyze stored time series. Inputs have one row per point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from quotegauge.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_to_period,
    truncate_timestamp,
)
from quotegauge.functions.numbers import (
    finite_or_null,
    floor_div,
    is_finite,
    round_half_even,
)
from quotegauge.operators.chunks import (
    MICROS_COL,
    chunk_window,
    assign_chunks,
    is_primary_row,
)
from quotegauge.schemas import METRICS, POINT_KEY

AUTOCORRELATION_LAGS = (1, 5, 15, MINUTE, 5 * MINUTE)

# Standard deviations below these thresholds are treated as floating-point noise.
_FLAT_BASELINE_TOLERANCE = 1e-6
_FLAT_SERIES_TOLERANCE = 1e-9


def validate_metrics(metrics: Sequence[str]) -> list[str]:
    """Return deduplicated metric names. Raise ``ValueError`` if none are given or any is unknown."""
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(f"metrics must be some of {METRICS}, not {metrics!r}")
    return list(dict.fromkeys(metrics))


def select_finite_mean_spreads(points: DataFrame) -> DataFrame:
    """Select the key columns and ``avg_spread`` for points with a finite ``avg_spread``."""
    return points.filter(is_finite("avg_spread")).select(*POINT_KEY, "avg_spread")


def unpivot_metrics(points: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per point and selected metric, dropping nulls and casting to double."""
    unpivoted = points.unpivot(
        list(POINT_KEY), validate_metrics(metrics), "metric", "metric_value"
    )
    non_null = unpivoted.filter(col("metric_value").isNotNull())
    return non_null.withColumn("metric_value", col("metric_value").cast("double"))


def compute_hourly_summary(points: DataFrame) -> DataFrame:
    """Aggregate the four metrics per measurement and hour, ignoring non-finite values."""
    return points.groupBy(
        "measurement", truncate_timestamp("point_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_points"),
        F.min(finite_or_null("min_spread")).alias("min_spread"),
        F.max(finite_or_null("max_spread")).alias("max_spread"),
        avg(finite_or_null("avg_spread")).alias("avg_spread"),
        F.sum("sample_size").alias("sample_size"),
    )


def fill_gaps(points: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Return the mean spreads, adding a row per whole second in gaps of up to ``max_gap_seconds``.

    ``held_spread`` is forward-filled and ``linear_spread`` is linearly interpolated.
    """
    start_micros = col(MICROS_COL)
    value = col("avg_spread")
    gaps = (
        assign_chunks(select_finite_mean_spreads(points), ahead_seconds=max_gap_seconds)
        .withColumn("gap", lead(start_micros).over(chunk_window()) - start_micros)
        .withColumn("rise", lead(value).over(chunk_window()) - value)
        .filter(is_primary_row())
    )
    start_second = floor_div(start_micros, MICROS_PER_SECOND)
    is_fillable = col("gap") <= max_gap_seconds * MICROS_PER_SECOND
    end_second = floor_div(start_micros + col("gap") - 1, MICROS_PER_SECOND)
    seconds = sequence(
        start_second, when(is_fillable, end_second).otherwise(start_second)
    )
    exploded = gaps.withColumn("second", explode(seconds))

    point_micros = greatest(col("second") * MICROS_PER_SECOND, start_micros)
    interpolated = value + col("rise") * ((point_micros - start_micros) / col("gap"))
    return exploded.select(
        "measurement",
        timestamp_micros(point_micros).alias("point_time"),
        (point_micros > start_micros).alias("is_filled"),
        value.alias("held_spread"),
        when(point_micros > start_micros, interpolated)
        .otherwise(value)
        .alias("linear_spread"),
    )


def select_extreme_points(
    points: DataFrame, bucket_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Select each bucket's first, last, min and max mean spread, breaking ties by earliest time.

    When a bucket is one pixel wide, these render the same line as the full series (Jugel et al.,
    "M4: A Visualization-Oriented Time Series Data Aggregation", VLDB 2014).
    """
    point = struct("point_time", "avg_spread")
    m4_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "lowest": min_by(point, struct("avg_spread", "point_time")),
        "highest": min_by(point, struct(-col("avg_spread"), "point_time")),
    }
    buckets = (
        select_finite_mean_spreads(points)
        .groupBy(
            "measurement",
            truncate_timestamp("point_time", bucket_seconds).alias("bucket_start"),
        )
        .agg(*[agg.alias(name) for name, agg in m4_aggs.items()])
    )
    extreme_points = buckets.select("*", inline(array_distinct(array(*m4_aggs))))
    flags = [(col(name) == point).alias(f"is_{name}") for name in m4_aggs]
    return extreme_points.select(*POINT_KEY, "bucket_start", "avg_spread", *flags)


def _compute_moments(value: Column, window: WindowSpec) -> Column:
    return struct(
        count(value).over(window).alias("n"),
        coalesce(avg(value).over(window), lit(0.0)).alias("mean"),
        coalesce(var_pop(value).over(window), lit(0.0)).alias("variance"),
    )


def with_baseline(points: DataFrame, baseline_seconds: int) -> DataFrame:
    """Return finite mean spreads with the count, mean and stddev of the prior ``baseline_seconds``.

    Spark recomputes a sliding frame for every row. To avoid this, time is split into blocks of the
    baseline length, so a point's frame is the head of its own block plus the tail of the previous
    one. Both are expanding windows, which cost O(1) per row, and their moments can be merged
    without catastrophic cancellation.
    """
    block = timestamp_to_period("point_time", baseline_seconds)
    exploded = select_finite_mean_spreads(points).select(
        "*",
        pmod(
            unix_micros("point_time"), lit(baseline_seconds * MICROS_PER_SECOND)
        ).alias("offset"),
        posexplode(array(block, block + 1)).alias("blocks_back", "block"),
    )
    is_current_block = col("blocks_back") == 0
    value = col("avg_spread")
    block_window = Window.partitionBy("measurement", "block")
    head_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(desc("offset"))
    partial_moments = {
        "head": _compute_moments(when(is_current_block, value), head_window),
        "tail": _compute_moments(when(~is_current_block, value), tail_window),
    }

    head, tail = col("head"), col("tail")
    n = head["n"] + tail["n"]
    total = head["n"] * head["mean"] + tail["n"] * tail["mean"]
    between_sum_squares = try_divide(
        F.pow(head["mean"] - tail["mean"], 2) * head["n"] * tail["n"], n
    )
    sum_squares = (
        head["n"] * head["variance"]
        + tail["n"] * tail["variance"]
        + between_sum_squares
    )
    return (
        exploded.withColumns(partial_moments)
        .filter(is_current_block)
        .select(
            *POINT_KEY,
            "avg_spread",
            n.alias("baseline_points"),
            try_divide(total, n).alias("baseline_mean"),
            when(n > 1, sqrt(sum_squares / (n - 1))).alias("baseline_sd"),
        )
    )


def detect_spikes(
    points: DataFrame,
    baseline_seconds: int = 5 * MINUTE,
    min_points: int = 10,
    z_threshold: float = 3,
) -> DataFrame:
    """Return points whose mean spread has a z-score above ``z_threshold`` against its baseline."""
    z_score = try_divide(col("avg_spread") - col("baseline_mean"), "baseline_sd")
    scored = with_baseline(points, baseline_seconds).withColumn("z_score", z_score)
    has_valid_baseline = (col("baseline_points") >= min_points) & (
        col("baseline_sd") > _FLAT_BASELINE_TOLERANCE
    )
    return scored.filter(
        has_valid_baseline & (round_half_even("z_score", 6) > z_threshold)
    )


def compute_autocorrelation(
    points: DataFrame, lags: Sequence[int] = AUTOCORRELATION_LAGS
) -> DataFrame:
    """Compute the autocorrelation of non-negative mean spreads per series and lag (in seconds).

    Gaps are not filled. The result is null with fewer than three pairs or if either side is constant.
    """

    def lead_struct(lag: int) -> Column:
        lead_window = chunk_window().rangeBetween(
            lag * MICROS_PER_SECOND, lag * MICROS_PER_SECOND
        )
        lead_spread = F.max("avg_spread").over(lead_window)
        return struct(lit(lag).alias("lag_seconds"), lead_spread.alias("later"))

    spreads = select_finite_mean_spreads(points).filter(col("avg_spread") >= 0)
    pairs = (
        assign_chunks(spreads, ahead_seconds=max(lags))
        .withColumn("partners", array(*map(lead_struct, lags)))
        .filter(is_primary_row())
        .select("measurement", col("avg_spread").alias("earlier"), inline("partners"))
        .filter(col("later").isNotNull())
    )
    earlier_sd = stddev_pop("earlier")
    later_sd = stddev_pop("later")
    is_defined = (count("*") >= 3) & (
        least(earlier_sd, later_sd) >= _FLAT_SERIES_TOLERANCE
    )
    correlation = when(
        is_defined, covar_pop("earlier", "later") / (earlier_sd * later_sd)
    )
    return pairs.groupBy("measurement", "lag_seconds").agg(
        count("*").alias("n_pairs"), correlation.alias("correlation")
    )
