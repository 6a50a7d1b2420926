"""Tests that sliced windows match a single window per key and distribute hot keys across tasks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id, when

from quotegauge.operators import ordering, quantiles
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.ordering import Ordering
from quotegauge.session import MIN_SLICE_ROWS
from tests.comparison import assert_same_rows


def get_max_partition_fraction(df) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [row[1] for row in partition_stats.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_window_aggregates_match_python_reference(spark, configure, slice_rows):
    configure(MIN_SLICE_ROWS.key, slice_rows)
    rng = random.Random(slice_rows)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            position,
            rng.choice([None] * 30 + [-3, 1, 8]),
        )
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    aggregates = (
        "previous",
        "following",
        "greatest_before",
        "total_before",
        "total_after",
    )
    annotated = Ordering.of(df, ["key"], ["position"]).annotate(
        df, **{name: getattr(ordering, name)("value") for name in aggregates}
    )

    def compute_expected(key, position):
        key_rows = [
            (pos, value)
            for row_key, pos, value in rows
            if row_key == key and value is not None
        ]
        before = [value for pos, value in key_rows if pos < position]
        after = [value for pos, value in key_rows if pos > position]
        nearest = (before[-1] if before else None, after[0] if after else None)
        return (position, *nearest, max(before, default=None), sum(before), sum(after))

    assert_same_rows(
        annotated.select("position", *aggregates),
        [compute_expected(*row[:2]) for row in rows],
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 18, 10_000])
@pytest.mark.parametrize("ahead", [False, True])
def test_adjacent_rows_match_python_reference(spark, configure, slice_rows, ahead):
    configure(MIN_SLICE_ROWS.key, slice_rows)
    rng = random.Random(slice_rows)
    keys = ["hot"] * 8 + ["cold", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, position]))
        for position in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    order = Ordering.of(
        df.filter("position % 9 > 0"), ["key"], ["position"], at_most=len(rows)
    )
    result = order.with_adjacent(ahead=ahead, other="value").withColumn(
        "place", order.place()
    )
    sorted_rows = sorted(result.collect(), key=lambda row: row.place)
    for key in set(keys):
        positions, values = zip(
            *[row[1:] for row in rows if row[0] == key and row[1] % 9]
        )
        adjacent_values = [*values[1:], None] if ahead else [None, *values[:-1]]
        actual = [(row.position, row.other) for row in sorted_rows if row.key == key]
        assert actual == list(zip(positions, adjacent_values))


def test_with_adjacent_handles_ties_at_slice_boundaries(spark, as_if_large):
    df = spark.range(300).select(floor(col("id") / 100).alias("position"))
    result = Ordering.of(df, [], ["position"]).with_adjacent(
        ahead=True, other="position"
    )
    expected = [(0, 0, 99), (0, 1, 1), (1, 1, 99), (1, 2, 1), (2, 2, 99), (2, None, 1)]
    assert_same_rows(result.groupBy("position", "other").count(), expected)


def test_quotes_with_same_symbol_and_timestamp_are_distributed_across_partitions(
    spark, configure
):
    configure(MIN_SLICE_ROWS.key, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    quotes = spark.range(50_000).select(
        lit("AAA").alias("symbol"), lit(0).alias("ts_ns"), col("id").alias("quote_id")
    )
    ranked = ordering.build_event_ordering(quotes).annotate(
        quotes, rank=ordering.total_before(lit(1))
    )
    assert ranked.filter("rank <> quote_id").isEmpty()
    assert get_max_partition_fraction(ranked) < 0.3


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(20_000).withColumn(
        "key", when(col("id") > 0, "hot").otherwise("other")
    )
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    joined = lookup_join(skewed_df, lookup_df, "key", "left", salt_by="id")
    assert_same_rows(joined.groupBy("value").count(), [(1, 19_999), (None, 1)])
    assert get_max_partition_fraction(joined) < 0.3


def test_quantiles_are_exact_across_slices(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "single": [2.5],
        "tied": [1.0] * 200 + [2.0, 9.0],
        "spread out": [rng.random() for _ in range(301)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "group string, x double")
    quantile_exprs = [
        quantiles.interpolated_quantile("x", q) for q in (0, 0.5, 0.999, 1)
    ]
    buckets = df.groupBy("group", quantiles.log_bucket("x"))
    histogram = buckets.count().toDF("group", "bucket", "n")
    actual = (
        quantiles.compute_value_ranks(df, ["group"], "x")
        .groupBy("group")
        .agg(*quantile_exprs)
        .join(
            quantiles.compute_nearest_rank_percentiles(df, histogram, "x", {"p99": 99}),
            "group",
        )
    )
    expected = [
        (
            name,
            *np.quantile(values, [0, 0.5, 0.999, 1]),
            np.percentile(values, 99, method="inverted_cdf"),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(actual, expected)
