"""Split each symbol's history into periods of stable spread using binary segmentation.

If the first ``k`` of a segment's ``n`` levels deviate from its mean by ``s`` in total, splitting
there lowers the sum of squared deviations by ``s * s * n / (k * (n - k))``. One cumulative sum thus
gives the gain of every split. Oversized segments use distributed splits until they fit in one task.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from quotegauge.functions.clock import MINUTE, period_start
from quotegauge.functions.numbers import round_half_even
from quotegauge.models.levels import minute_levels
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.ordering import Ordering, total_before
from quotegauge.session import MAX_TASK_GROUP_ROWS, truncate_lineage

_SEGMENT_SCHEMA = (
    "symbol string, first bigint, last bigint, n_minutes bigint, mean_level double"
)
_GAIN_DECIMALS = 6


def _segment_locally(levels: DataFrame, min_minutes: int, min_gain: float) -> DataFrame:
    def split_segment(key: tuple, segment: pd.DataFrame) -> pd.DataFrame:
        ordered = segment.sort_values("minute")
        minutes = ordered["minute"].to_numpy()
        values = ordered["level"].to_numpy()
        pending, results = [(0, len(values))], []
        while pending:
            start, end = pending.pop()
            n, mean = end - start, values[start:end].mean()
            k = np.arange(min_minutes, n - min_minutes + 1)
            s = np.cumsum(values[start:end] - mean)[k - 1]
            gains = np.round(s * s * n / (k * (n - k)), _GAIN_DECIMALS)
            if gains.size and gains.max() > min_gain:
                split = start + k[gains.argmax()]
                pending += [(start, split), (split, end)]
            else:
                results.append((key[0], minutes[start], minutes[end - 1], n, mean))
        return pd.DataFrame(results)

    flattened = levels.select("segment.*", "minute", "level")
    return flattened.groupBy("symbol", "begins").applyInPandas(
        split_segment, _SEGMENT_SCHEMA
    )


def _find_best_splits(
    levels: DataFrame, min_minutes: int, min_gain: float
) -> DataFrame:
    """Return the first minute after the best split, for each segment with an eligible split."""
    cumulative = Ordering.of(levels, ["segment"], ["minute"]).annotate(
        levels, k=total_before(lit(1)), s=total_before(col("level") - col("mean_level"))
    )
    k = col("k")
    s = col("s")
    n = col("n_minutes")
    gain = round_half_even(try_divide(s * s * n, k * (n - k)), _GAIN_DECIMALS)
    candidates = cumulative.where((least(k, n - k) >= min_minutes) & (gain > min_gain))
    best_split = min_by("minute", struct(-gain, "minute"))
    return candidates.groupBy("segment").agg(best_split.alias("cut"))


def _oversized_segments(levels: DataFrame) -> DataFrame:
    segments = levels.groupBy("segment").agg(
        F.min("minute").alias("first"),
        F.max("minute").alias("last"),
        count("*").alias("n_minutes"),
        avg("level").alias("mean_level"),
    )
    return segments.where(
        col("n_minutes") > MAX_TASK_GROUP_ROWS.of(levels.sparkSession)
    )


def _apply_splits(levels: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign levels at or after each split to a new segment, dropping segments with no split."""
    right_segment = struct("segment.symbol", col("cut").alias("begins"))
    segment_key = when(col("minute") >= col("cut"), right_segment).otherwise(
        col("segment")
    )
    joined = lookup_join(levels, splits, "segment", salt_by="minute")
    return joined.withColumn("segment", segment_key).drop("cut")


def find_stable_segments(
    quotes: DataFrame, min_minutes: int = 5, min_gain: float = 2
) -> DataFrame:
    """Segment each symbol until no split with ``min_minutes`` per side exceeds ``min_gain``."""
    root_segment = struct("symbol", lit(None).cast("long").alias("begins"))
    levels = truncate_lineage(
        minute_levels(quotes).select(root_segment.alias("segment"), "minute", "level")
    )
    results = []
    while not (oversized := _oversized_segments(levels)).isEmpty():
        with_stats = lookup_join(levels, oversized, "segment", "left", salt_by="minute")
        is_oversized = col("n_minutes").isNotNull()
        splits = truncate_lineage(
            _find_best_splits(with_stats.where(is_oversized), min_minutes, min_gain)
        )
        unsplit = oversized.join(splits, "segment", "left_anti")
        results.append(unsplit.select("segment.symbol", "*").drop("segment"))
        results.append(
            _segment_locally(with_stats.where(~is_oversized), min_minutes, min_gain)
        )
        levels = truncate_lineage(_apply_splits(levels, splits))

    results.append(_segment_locally(levels, min_minutes, min_gain))
    return reduce(DataFrame.unionByName, results).select(
        "symbol",
        period_start("first", MINUTE).alias("first_minute"),
        period_start("last", MINUTE).alias("last_minute"),
        "n_minutes",
        "mean_level",
    )
