"""Compute a robust daily mean spread by iterative sigma clipping until no outliers remain.

Equal spreads are kept or removed together, so clipping works on counts per distinct spread. A day
with few distinct spreads, as tick sizes normally ensure, is processed in a single task. Other days
are clipped by repeated distributed aggregations, with the same result.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct

from quotegauge.functions.clock import nanos_to_utc_date
from quotegauge.functions.numbers import is_finite
from quotegauge.functions.prices import spread
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.quotes import filter_identified
from quotegauge.session import (
    MAX_TASK_GROUP_ROWS,
    truncate_lineage,
    get_shuffle_partitions,
)

_KEYS = ["symbol", "quote_date"]
_RESULT_SCHEMA = (
    "symbol string, quote_date date, n_quotes bigint, n_kept bigint, n_rounds int, "
    "min_spread double, max_spread double, avg_spread double"
)
# Keeps spreads that differ only by floating-point noise from counting as outliers.
_TOLERANCE = 1e-9


def _clip_local(counts: DataFrame, sigmas: float) -> DataFrame:
    def clip(day: pa.Table) -> pa.Table:
        spreads = day["spread"].to_numpy()
        weights = day["n"].to_numpy()
        n_quotes, n_rounds = weights.sum(), 0
        while True:
            mean = weights @ spreads / weights.sum()
            stddev = np.sqrt(weights @ (spreads - mean) ** 2 / weights.sum())
            is_outlier = np.abs(spreads - mean) > sigmas * stddev + _TOLERANCE
            if not is_outlier.any():
                break
            spreads = spreads[~is_outlier]
            weights = weights[~is_outlier]
            n_rounds = n_rounds + 1
        return pa.table(
            {
                **{key: day[key][:1] for key in _KEYS},
                "n_quotes": [n_quotes],
                "n_kept": [weights.sum()],
                "n_rounds": [np.int32(n_rounds)],
                "min_spread": [spreads.min()],
                "max_spread": [spreads.max()],
                "avg_spread": [mean],
            }
        )

    days = counts.repartition(
        get_shuffle_partitions(counts.sparkSession), *_KEYS
    ).groupBy(*_KEYS)
    return days.applyInArrow(clip, _RESULT_SCHEMA)


def _clip_distributed(counts: DataFrame, sigmas: float) -> DataFrame:
    def is_outlier(column: str) -> Column:
        return (
            F.abs(col(column) - col("avg_spread"))
            > sigmas * col("deviation") + _TOLERANCE
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n")) / F.sum("n")

    remaining = counts.select("day", "n_quotes", "spread", "n")
    results = []
    for n_rounds in count():
        means = remaining.groupBy("day").agg(weighted_mean(col("spread")).alias("mean"))
        stats = truncate_lineage(
            lookup_join(remaining, truncate_lineage(means), "day", salt_by="spread")
            .groupBy("day", "n_quotes")
            .agg(
                F.sum("n").alias("n_kept"),
                lit(n_rounds).alias("n_rounds"),
                F.min("spread").alias("min_spread"),
                F.max("spread").alias("max_spread"),
                F.max("mean").alias("avg_spread"),
                sqrt(weighted_mean((col("spread") - col("mean")) ** 2)).alias(
                    "deviation"
                ),
            )
        )
        has_outliers = is_outlier("min_spread") | is_outlier("max_spread")
        results.append(
            stats.filter(~has_outliers).select("day.*", "*").drop("day", "deviation")
        )
        bounds = stats.filter(has_outliers).select("day", "avg_spread", "deviation")
        if bounds.isEmpty():
            return reduce(DataFrame.union, results)
        inliers = lookup_join(remaining, bounds, "day", salt_by="spread").filter(
            ~is_outlier("spread")
        )
        remaining = truncate_lineage(inliers.select(*remaining.columns))


def sigma_clip_spreads(quotes: DataFrame, sigmas: float = 3) -> DataFrame:
    """Summarise finite spreads per symbol and date, clipped at ``sigmas`` standard deviations."""
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or every quote could be an outlier"
        )
    date = nanos_to_utc_date("ts_ns").alias("quote_date")
    counts = truncate_lineage(
        filter_identified(quotes)
        .filter(is_finite(spread()))
        .groupBy("symbol", date, spread().alias("spread"))
        .agg(F.count("*").alias("n"))
    )
    keyed = counts.withColumn("day", struct(*_KEYS))
    oversized = (
        keyed.groupBy("day")
        .agg(F.count("*").alias("n_distinct"), F.sum("n").alias("n_quotes"))
        .filter(col("n_distinct") > MAX_TASK_GROUP_ROWS.of(quotes.sparkSession))
    )
    if oversized.isEmpty():
        return _clip_local(counts, sigmas)
    with_stats = lookup_join(keyed, oversized, "day", "left", salt_by="spread")
    is_oversized = col("n_distinct").isNotNull()
    local_results = _clip_local(
        with_stats.filter(~is_oversized).select(*counts.columns), sigmas
    )
    return local_results.unionByName(
        _clip_distributed(with_stats.filter(is_oversized), sigmas)
    )
