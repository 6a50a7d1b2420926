"""Detect bursts of rapid quoting.

Spark's session windows process each symbol in a single task and, unless late quotes are dropped,
rewrite every session in every batch. Instead, this job stores each symbol's completed runs of
quotes. Each batch merges its quotes with the stored runs in the affected hours and upserts the
changes.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    timestamp_to_period,
    period_start,
)
from quotegauge.functions.numbers import finite_or_null
from quotegauge.functions.prices import spread
from quotegauge.operators.quotes import filter_identified, with_event_time
from quotegauge.session import cached
from quotegauge.sources.file_streams import validate_output_checkpoint
from quotegauge.sources.store import StoreLayout, Store
from quotegauge.streaming.launch import start_foreach_batch_query

# Store runs of any length, since a late quote can turn them into a burst. A run that is merged
# into one with a later end is tombstoned with is_absorbed.
QUOTE_RUNS_LAYOUT = StoreLayout(
    "symbol string, burst_start timestamp, burst_end timestamp, n_quotes bigint, "
    "min_spread double, max_spread double, is_absorbed boolean",
    ("symbol", "burst_end"),
    "burst_end",
)

_MAX_GAP = timedelta(seconds=1)
_MAX_GAP_MICROS = _MAX_GAP.seconds * MICROS_PER_SECOND


def _merged_run_aggs() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_quotes").alias("n_quotes"),
        F.min("min_spread").alias("min_spread"),
        F.max("max_spread").alias("max_spread"),
        bool_or("is_new").alias("is_new"),
        F.max("final_count").alias("final_count"),
    ]


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the runs in each group that overlap or are at most ``_MAX_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_breaks = runs.withColumn(
        "is_break", micros_between(prev_max_end, "burst_start") > _MAX_GAP_MICROS
    )
    with_run_ids = with_breaks.withColumn("run", count_if("is_break").over(window))
    return with_run_ids.groupBy(*keys, "run").agg(*_merged_run_aggs()).drop("run")


def _merge_runs_by_second(runs: DataFrame) -> DataFrame:
    """Merge runs that start in the same second, leaving at most 3,600 rows per symbol and hour."""
    second = timestamp_to_period("burst_start", _MAX_GAP.seconds).alias("second")
    return runs.groupBy("symbol", second).agg(*_merged_run_aggs()).drop("second")


def _explode_by_hour(runs: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Explode each run into one row per ``hour`` that it overlaps when padded by ``margin``."""
    bounds = col("burst_start") - margin, col("burst_end") + margin
    return runs.withColumn(
        "hour",
        explode(sequence(*[timestamp_to_period(bound, HOUR) for bound in bounds])),
    )


def _build_maximal_runs(runs: DataFrame) -> DataFrame:
    """Merge runs within each symbol and hour, then merge only those near hour boundaries."""
    hour_start = period_start("hour", HOUR)
    hour_end = period_start(col("hour") + 1, HOUR)
    clipped_cols = {
        "burst_start": greatest("burst_start", hour_start),
        "burst_end": least("burst_end", hour_end),
        "n_quotes": when(col("burst_start") >= hour_start, col("n_quotes")),
    }
    hourly_runs = _merge_adjacent_runs(
        _explode_by_hour(runs).withColumns(clipped_cols), ["symbol", "hour"]
    )
    start = col("burst_start")
    end = col("burst_end")
    is_interior = (start > hour_start + _MAX_GAP) & (end < hour_end - _MAX_GAP)
    keyed_runs = hourly_runs.withColumn("alone", when(is_interior, start))
    return _merge_adjacent_runs(keyed_runs, ["symbol", "alone"]).drop("alone")


def _read_adjacent_runs(store: Store, new_runs: DataFrame, batch_id: int) -> DataFrame:
    """Read the stored runs that may merge with ``new_runs``, as they were before this batch."""
    bounds = F.min("burst_start") - _MAX_GAP, F.max("burst_end") + _MAX_GAP
    daily_bounds = (
        new_runs.groupBy(timestamp_to_period("burst_start", DAY)).agg(*bounds).toArrow()
    )
    lower_bounds = daily_bounds[1].to_pylist()
    upper_bounds = daily_bounds[2].to_pylist()
    overlap_predicates = [
        f"burst_end >= TIMESTAMP '{lower}' AND burst_start <= TIMESTAMP '{upper}'"
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
    # Newer versions of a key never start later, so filtering first can't expose a stale version.
    versions = store.versions(min(lower_bounds, default=None)).filter(
        " OR ".join(overlap_predicates) or "false"
    )
    affected_hours = (
        _explode_by_hour(new_runs, _MAX_GAP).select("symbol", "hour").distinct()
    )
    affected_versions = _explode_by_hour(versions).join(
        affected_hours, ["symbol", "hour"], "left_semi"
    )
    adjacent_runs = store.resolve(affected_versions.drop("hour"))
    # An earlier attempt at this batch may have written some rows. Their counts are already final.
    is_current_batch = col("batch_id") == batch_id
    final_count = when(is_current_batch & ~col("is_absorbed"), col("n_quotes"))
    return adjacent_runs.filter(is_current_batch | ~col("is_absorbed")).withColumn(
        "final_count", final_count
    )


def _compute_changed_runs(new_runs: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return the runs that contain new quotes, plus tombstones for the stored runs they absorb."""
    merged = _build_maximal_runs(
        new_runs.unionByName(stored_runs, allowMissingColumns=True)
    )
    with_counts = merged.withColumn("n_quotes", coalesce("final_count", "n_quotes"))
    value_cols = ("burst_start", "n_quotes", "min_spread", "max_spread")
    updated = with_counts.select(
        *QUOTE_RUNS_LAYOUT.key, "is_new", struct(*value_cols).alias("now")
    )
    existing = stored_runs.select(
        *QUOTE_RUNS_LAYOUT.key, struct(*value_cols).alias("before")
    )
    return (
        updated.join(existing, list(QUOTE_RUNS_LAYOUT.key), "full")
        .withColumns(
            {"is_absorbed": col("now").isNull(), "run": coalesce("now", "before")}
        )
        .filter(col("is_new") | col("is_absorbed"))
        .select(*QUOTE_RUNS_LAYOUT.key, "run.*", "is_absorbed")
    )


def start_burst_detector(
    feed: DataFrame, store: Store, progress: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the feed's runs into a ``QUOTE_RUNS_LAYOUT`` store tied to checkpoint ``progress``."""
    validate_output_checkpoint(feed.sparkSession, store.path, progress)
    single_quote_runs = with_event_time(filter_identified(feed)).select(
        "symbol",
        col("event_time").alias("burst_start"),
        col("event_time").alias("burst_end"),
        lit(1).alias("n_quotes"),
        finite_or_null(spread()).alias("min_spread"),
        finite_or_null(spread()).alias("max_spread"),
        lit(True).alias("is_new"),
        lit(None).cast("long").alias("final_count"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_merge_runs_by_second(batch_df)) as new_runs:
            store.upsert(
                _compute_changed_runs(
                    new_runs, _read_adjacent_runs(store, new_runs, batch_id)
                ),
                batch_id,
            )

    return start_foreach_batch_query(single_quote_runs, process_batch, progress, every)


def read_bursts(
    store: Store, min_quotes: int = 10, since: datetime | None = None
) -> DataFrame:
    """Read the runs of at least ``min_quotes`` quotes with no gap longer than one second.

    With ``since``, returns the full runs that end at or after it. The ``min_quotes`` filter is
    pushed down to the scan.
    """
    runs = store.resolve(store.versions(since).filter(col("n_quotes") >= min_quotes))
    return runs.filter(~col("is_absorbed")).drop("is_absorbed", "batch_id")
