"""Deduplicate a write log to the latest version of each row."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from quotegauge.functions.clock import as_utc
from quotegauge.schemas import POINT_KEY


def get_latest_versions(
    writes: DataFrame, key_cols: Sequence[str] = POINT_KEY, version: str = "batch_id"
) -> DataFrame:
    """Return the full row with the highest ``version`` per key, including any null values.

    Unlike a window function, an aggregation reduces frequently rewritten keys before the shuffle.
    Aggregating per column instead of as one struct avoids a sort and allows column pruning.
    """
    latest_cols = [
        max_by(name, version).alias(name)
        for name in writes.columns
        if name not in key_cols
    ]
    return writes.groupBy(*key_cols).agg(*latest_cols).select(*writes.columns)


def filter_time_range(
    df: DataFrame,
    since: datetime | None,
    until: datetime | None,
    time_col: str = "point_time",
) -> DataFrame:
    """Filter to rows with ``since <= time_col < until``. ``None`` leaves that side unbounded."""
    if since is not None:
        df = df.filter(col(time_col) >= as_utc(since))
    if until is not None:
        df = df.filter(col(time_col) < as_utc(until))
    return df
