"""Per-minute spread levels shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from quotegauge.functions.clock import MINUTE, nanos_to_period
from quotegauge.functions.prices import spread_level
from quotegauge.operators.quotes import filter_tradable


def minute_levels(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean log relative spread and any ``extra_aggs`` per symbol and epoch ``minute``.

    The result has at most 1,440 rows per symbol and day, regardless of quote volume.
    """
    by_minute = filter_tradable(quotes).groupBy(
        "symbol", nanos_to_period("ts_ns", MINUTE).alias("minute")
    )
    return by_minute.agg(avg(spread_level()).alias("level"), *extra_aggs)
