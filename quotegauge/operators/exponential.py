"""Time-based exponentially weighted moving average (EWMA) over a series' full history.

The recurrence is linear, so it needs no per-point loop. Each time chunk is smoothed independently
with a weighted running sum, as if the series started there. The resulting initialization error is
the difference between the chunk's first value and the true preceding level. That error decays at
the same rate as the weights, and the true levels are derived from one summary row per chunk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from quotegauge import defaults
from quotegauge.functions.clock import MICROS_PER_SECOND
from quotegauge.functions.numbers import floor_div
from quotegauge.operators.chunks import CHUNK_COL, MICROS_COL, chunk_window
from quotegauge.operators.series import select_finite_mean_spreads

# Weights within a chunk span 2**120, well within the range of a double. Over 18 chunks they span
# more than that whole range, so older contributions underflow to exactly zero.
_HALF_LIVES_PER_CHUNK = 120
_MAX_LOOKBACK_CHUNKS = 19


def _decay_factor(elapsed: Column, half_life: int) -> Column:
    # Split into whole and fractional half-lives to avoid losing precision on large exponents.
    fraction = pmod(elapsed, lit(half_life)) / half_life
    return F.pow(0.5, floor_div(elapsed, half_life)) * F.pow(0.5, fraction)


def _smooth_chunks(points: DataFrame, half_life: int) -> DataFrame:
    """Compute each point's ``local`` EWMA using only the points in its chunk."""
    chunk_micros = half_life * _HALF_LIVES_PER_CHUNK
    time = col(MICROS_COL)
    running_window = chunk_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    decay = coalesce(
        _decay_factor(time - lag(time).over(chunk_window()), half_life), lit(0.0)
    )
    return (
        select_finite_mean_spreads(points)
        .select(
            "measurement", "avg_spread", unix_micros("point_time").alias(MICROS_COL)
        )
        .withColumn(CHUNK_COL, floor_div(time, chunk_micros))
        # The downstream join would infer this filter on one side only, scanning the points twice.
        .filter(col(CHUNK_COL).isNotNull())
        .withColumn(
            "weight",
            _decay_factor(chunk_micros - pmod(time, lit(chunk_micros)), half_life),
        )
        .withColumn("share", (1 - decay) * col("avg_spread") * col("weight"))
        .withColumn("local", F.sum("share").over(running_window) / col("weight"))
    )


def _compute_global_level(prev_state: Column, point: Column, half_life: int) -> Column:
    """Correct a point's local EWMA using the level and time of the last point before its chunk."""
    decay = _decay_factor(point[MICROS_COL] - prev_state[MICROS_COL], half_life)
    return point["local"] + coalesce(
        (prev_state["level"] - point["first"]) * decay, lit(0.0)
    )


def _compute_chunk_initial_states(smoothed: DataFrame, half_life: int) -> DataFrame:
    """Return each chunk's ``first`` value and the state ``before`` it, null for the first chunk."""

    def update_state(state: Column, summary: Column) -> Column:
        level = _compute_global_level(state, summary, half_life)
        return struct(level.alias("level"), summary[MICROS_COL].alias(MICROS_COL))

    summaries = smoothed.groupBy("measurement", CHUNK_COL).agg(
        min_by("avg_spread", MICROS_COL).alias("first"),
        max_by("local", MICROS_COL).alias("local"),
        F.max(MICROS_COL).alias(MICROS_COL),
    )
    lookback = (
        Window.partitionBy("measurement")
        .orderBy(CHUNK_COL)
        .rowsBetween(-_MAX_LOOKBACK_CHUNKS, -1)
    )
    history = collect_list(struct("first", "local", MICROS_COL)).over(lookback)
    null_state = lit(None).cast(f"struct<level: double, {MICROS_COL}: bigint>")
    return summaries.withColumn("history", history).select(
        "measurement",
        CHUNK_COL,
        "first",
        aggregate("history", null_state, update_state).alias("before"),
    )


def compute_ewma(
    points: DataFrame, half_life_seconds: int = defaults.SMOOTHING_SECONDS
) -> DataFrame:
    """Compute the EWMA at each finite mean spread, without resetting at midnight or after gaps."""
    half_life = half_life_seconds * MICROS_PER_SECOND
    smoothed = _smooth_chunks(points, half_life)
    level = _compute_global_level(
        col("before"), struct("first", "local", MICROS_COL), half_life
    )
    return smoothed.join(
        _compute_chunk_initial_states(smoothed, half_life), ["measurement", CHUNK_COL]
    ).select(
        "measurement",
        timestamp_micros(MICROS_COL).alias("point_time"),
        "avg_spread",
        level.alias("ewma_spread"),
    )
