"""Store maintenance jobs: compaction, backfill, merge, repair and rollup."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, when

from quotegauge import defaults
from quotegauge.functions.clock import HOUR, as_utc, truncate_timestamp, utc_date
from quotegauge.operators.payloads import decode_quotes
from quotegauge.operators.quotes import filter_identified, filter_symbols
from quotegauge.operators.series import compute_hourly_summary
from quotegauge.operators.spread_stats import (
    compute_spread_stats,
    compute_subscription_points,
    to_points,
)
from quotegauge.operators.versions import filter_time_range
from quotegauge.schemas import (
    METRICS_DDL,
    METRICS,
    POINT_KEY,
    PRICE_COLUMNS,
    QUOTE_SCHEMA,
    enforce_schema,
)
from quotegauge.session import truncate_lineage
from quotegauge.sources.store import StoreLayout, Store

SYMBOL_POINTS = StoreLayout(
    f"symbol string, point_time timestamp, {METRICS_DDL}",
    ("symbol", "point_time"),
    "point_time",
)
HOURLY_ROLLUP = StoreLayout(
    f"measurement string, hour_start timestamp, n_points bigint, {METRICS_DDL}",
    ("measurement", "hour_start"),
    "hour_start",
)


def compact_and_expire(
    store: Store, as_of: datetime, retention: timedelta = defaults.RETENTION
) -> list[str]:
    """Compact a store to the latest version of each point and return the superseded directories.

    Points older than ``retention`` at ``as_of`` expire without being read, and date partitions
    unchanged since the last compaction are skipped. Readers see the old data until the rewrite
    completes. No files are deleted; use :func:`~quotegauge.jobs.retention.purge` to do that too.
    """
    store.compact(since=as_utc(as_of) - retention)
    return store.generations.superseded()


def backfill(
    spark: SparkSession,
    quotes_path: str,
    store: Store,
    window_seconds: int = defaults.WINDOW_SECONDS,
) -> None:
    """Overwrite a ``SYMBOL_POINTS`` store with points computed from a Parquet table of quotes.

    Raises ``SchemaMismatchError`` before writing if the table doesn't match the quote schema.
    """
    quotes = enforce_schema(spark.read.parquet(quotes_path), QUOTE_SCHEMA)
    points = to_points(
        compute_spread_stats(filter_identified(quotes), ["symbol"], window_seconds)
    )
    store.replace(points.withColumn("batch_id", lit(0).cast("long")))


def merge_records(
    store: Store,
    records: DataFrame,
    symbols: str | Sequence[str],
    measurement: str = defaults.MEASUREMENT,
) -> int:
    """Upsert points computed from the topic records for ``symbols`` and return the batch id."""
    quotes = filter_symbols(decode_quotes(records, ("symbol", *PRICE_COLUMNS)), symbols)
    return store.upsert(to_points(compute_spread_stats(quotes), measurement))


def get_merge_outcomes(store: Store, batch_id: int) -> DataFrame:
    """Return points as of a batch, with its outcome: ``inserted``, ``replaced`` or ``kept``."""
    latest_metrics = [max_by(metric, "batch_id").alias(metric) for metric in METRICS]
    outcome = (
        when(F.max("batch_id") < batch_id, "kept")
        .when(F.min("batch_id") < batch_id, "replaced")
        .otherwise("inserted")
    )
    return (
        store.versions()
        .filter(col("batch_id") <= batch_id)
        .groupBy(*POINT_KEY)
        .agg(*latest_metrics, outcome.alias("outcome"))
    )


def _collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect the distinct UTC dates in ``time_col``, for partition pruning."""
    return df.agg(collect_set(utc_date(time_col))).first()[0]


def repair(store: Store, quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Insert the expected points that are missing and return them as read from the store.

    Existing points are never updated, even if they are inconsistent with the quotes.
    """
    expected = truncate_lineage(compute_subscription_points(quotes, subscriptions))
    dates = _collect_distinct_dates(expected, "point_time")
    existing_keys = store.versions_on(dates).select(*POINT_KEY).distinct()
    batch_id = store.upsert(expected.join(existing_keys, list(POINT_KEY), "left_anti"))
    return store.versions_on(dates).filter(col("batch_id") == batch_id).drop("batch_id")


def refresh_rollup(
    store: Store,
    rollup: Store,
    writes: DataFrame,
    frozen_before: datetime | None = None,
) -> None:
    """Recompute the ``HOURLY_ROLLUP`` hours affected by ``writes``, which must already be stored.

    Min and max can't be retracted incrementally, so affected hours are rebuilt from their points.
    Pass the store's retention cutoff as ``frozen_before``: earlier hours contain expired points,
    so their existing aggregates are preserved.
    """
    hour_start = truncate_timestamp("point_time", HOUR).alias("hour_start")
    hours = writes.select("measurement", hour_start).distinct()
    affected_hours = truncate_lineage(
        filter_time_range(hours, frozen_before, None, "hour_start")
    )
    points = store.resolve(
        store.versions_on(_collect_distinct_dates(affected_hours, "hour_start"))
    )
    rollup.upsert(
        compute_hourly_summary(points).join(
            affected_hours, list(HOURLY_ROLLUP.key), "left_semi"
        )
    )
