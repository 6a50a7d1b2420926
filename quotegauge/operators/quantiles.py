"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. Here values are
counted, then ranked with an :class:`Ordering`, so a quantile becomes an ordinary aggregate.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, struct, when

from quotegauge.functions.numbers import floor_div
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.ordering import Ordering, total_after, total_before
from quotegauge.session import truncate_lineage

_BUCKETS_PER_LOG_UNIT = 16


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rank counts per group and distinct value of ``value_col``, which must not be null.

    ``n_equal`` counts rows with that value, ``n_below`` smaller ones, ``n_group`` the whole group.
    """
    counts = truncate_lineage(
        df.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))
    )
    ranked = Ordering.of(counts, keys, [value_col]).annotate(
        counts, n_below=total_before("n_equal"), n_above=total_after("n_equal")
    )
    n_group = col("n_below") + col("n_equal") + col("n_above")
    return ranked.select(
        *keys, value_col, "n_equal", "n_below", n_group.alias("n_group")
    )


def group_size() -> Column:
    """Aggregate the output of :func:`compute_value_ranks` to the group's original row count."""
    return F.sum("n_equal")


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(when(col("n_below") <= position, col(value_col)))


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Linearly interpolate the value at zero-based position ``quantile * (n - 1)``.

    Use as an aggregate over the output of :func:`compute_value_ranks`.
    """
    position = quantile * (col("n_group") - 1)
    lower = _value_at(value_col, floor(position))
    upper = _value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket index, non-decreasing in the value. Buckets are about 6% wide."""
    return (
        signum(value_col) * floor(_BUCKETS_PER_LOG_UNIT * log1p(F.abs(value_col)))
    ).cast("int")


def compute_nearest_rank_percentiles(
    df: DataFrame, histogram: DataFrame, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each named percentile per ``group`` as the value at rank ``ceil(n * percent / 100)``.

    ``histogram`` gives the row count ``n`` per ``group`` and ``bucket`` of :func:`log_bucket`.
    It identifies the buckets containing the target ranks, and only their rows are ranked. This
    suits high-cardinality values, where counting duplicates would not reduce the data.
    """

    def contains_percentile(percent: int, n_before: Column, count_col: str) -> Column:
        target_rank = floor_div(col("n_total") * percent + 99, 100)
        return target_rank.between(n_before + 1, n_before + col(count_col))

    group_window = Window.partitionBy("group")
    cumulative_histogram = histogram.select(
        struct("group", "bucket").alias("cell"),
        "n",
        (F.sum("n").over(group_window.orderBy("bucket")) - col("n")).alias("n_lower"),
        F.sum("n").over(group_window).alias("n_total"),
    )
    bucket_filters = [
        contains_percentile(percent, col("n_lower"), "n")
        for percent in percentiles.values()
    ]
    target_buckets = truncate_lineage(
        cumulative_histogram.filter(reduce(operator.or_, bucket_filters))
    )
    bucketed = df.select(
        struct("group", log_bucket(value_col).alias("bucket")).alias("cell"), value_col
    )
    candidates = lookup_join(bucketed, target_buckets, "cell", salt_by=value_col)
    n_before = col("n_lower") + col("n_below")
    percentile_aggs = [
        F.max(
            when(contains_percentile(percent, n_before, "n_equal"), col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    ranks = compute_value_ranks(candidates, ["cell", "n_lower", "n_total"], value_col)
    return ranks.groupBy("cell.group").agg(*percentile_aggs)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median as ``output_col``, averaging the middle two values if needed."""
    ranks = compute_value_ranks(df, keys, value_col)
    return ranks.groupBy(*keys).agg(
        interpolated_quantile(value_col, 0.5).alias(output_col)
    )
