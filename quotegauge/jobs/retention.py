"""Bound a store's size by expiring points, dropping old versions and reclaiming storage."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quotegauge import defaults
from quotegauge.functions.clock import as_utc, utc_date
from quotegauge.session import truncate_lineage
from quotegauge.sources import filesystem
from quotegauge.sources.store import Store

log = logging.getLogger(__name__)

# How long files replaced by a compaction remain available to in-flight queries.
READER_GRACE_PERIOD = timedelta(hours=1)


@dataclass(frozen=True)
class PurgeResult:
    """Action per date partition, store size before and after, and remaining superseded paths."""

    actions: Mapping[date | None, str]
    bytes_before: int
    bytes_after: int
    left: tuple[str, ...]


def purge(
    store: Store,
    as_of: datetime,
    retention: timedelta = defaults.RETENTION,
    grace: timedelta = READER_GRACE_PERIOD,
) -> PurgeResult:
    """Compact modified partitions, expire old points, and delete directories unused for ``grace``.

    Only directories that this process created inside the store are deleted. Those from earlier
    runs are listed in the result, for their owner or a lifecycle rule to clean up. The store stays
    readable throughout, and an interrupted purge is completed by the next one.
    """
    spark = store.spark
    generations = store.generations
    bytes_before = filesystem.get_total_bytes(spark, store.path)
    actions = store.compact(as_utc(as_of) - retention)
    for path in generations.superseded(
        datetime.now(timezone.utc) - grace if grace else None
    ):
        filesystem.remove_own(spark, path)
    bytes_after = filesystem.get_total_bytes(spark, store.path)
    remaining = tuple(generations.superseded())
    message = "%s: %d bytes before the purge, %d after; %d superseded folders are left"
    log.info(message, store.path, bytes_before, bytes_after, len(remaining))
    return PurgeResult(actions, bytes_before, bytes_after, remaining)


def purge_with_audit(
    store: Store, as_of: datetime, retention: timedelta = defaults.RETENTION
) -> DataFrame:
    """Purge a point store and return one audit row per date. Requires no concurrent readers.

    Counts the points before the purge and the rows in all files after it, so unlike
    :func:`purge` this scans the entire store.
    """
    point_date = utc_date("point_time").alias("point_date")
    is_expired = col("point_time") < as_utc(as_of) - retention
    point_aggs = count("*").alias("n_points"), count_if(is_expired).alias("n_expired")
    counts_before = truncate_lineage(store.read().groupBy(point_date).agg(*point_aggs))
    actions = purge(store, as_of, retention, grace=timedelta(0)).actions
    row_aggs = count("*").alias("rows_left"), F.sum("sample_size").alias("quotes_left")
    counts_after = truncate_lineage(
        store.rows_on_disk().groupBy(point_date).agg(*row_aggs)
    )

    def label_dates(action: str):
        dates = [
            day for day, applied_action in actions.items() if applied_action == action
        ]
        return when(col("point_date").isin(dates), action)

    action = coalesce(
        label_dates("dropped"), label_dates("untouched"), lit("compacted")
    ).alias("action")
    audit = counts_before.select("point_date", action, "n_points", "n_expired")
    return audit.join(counts_after, "point_date", "left").fillna(0)
