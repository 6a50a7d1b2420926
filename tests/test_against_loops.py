"""Check iterative and approximate results against simple reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quotegauge.models import comovement
from quotegauge.models.components import connected_components
from quotegauge.operators.exponential import compute_ewma
from quotegauge.plans import charts, research, shared_sql, spreads
from quotegauge.schemas import POINT_WRITE_SCHEMA
from quotegauge.session import MAX_TASK_GROUP_ROWS
from tests.builders import make_df, point, quote
from tests.comparison import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["recording", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(query: str, folder: str) -> pd.DataFrame:
    return run_sql(query, folder).to_pandas()


def levels(folder: str) -> pd.DataFrame:
    columns = "symbol, minute_start, avg(ln(1 + bps)) AS level"
    return query_to_pandas(
        f"SELECT {columns} FROM {shared_sql.TRADABLE_QUOTES} GROUP BY ALL ORDER BY ALL",
        folder,
    )


def compute_reference_ewma(points: list[tuple]) -> list[tuple]:
    result, state = [], {}
    for measurement, time, value in sorted(points):
        prev_time, prev_ewma = state.get(measurement, (time, value))
        decay = 0.5 ** ((time - prev_time).total_seconds() / 15)
        state[measurement] = (time, decay * prev_ewma + (1 - decay) * value)
        result.append((measurement, time, value, state[measurement][1]))
    return result


def test_ewma_matches_reference(spark, folder):
    columns = "measurement, point_time, avg_spread"
    finite_points = run_sql(
        f"SELECT {columns} FROM {shared_sql.POINTS} WHERE isfinite(avg_spread)", folder
    )
    assert_same_rows(
        charts.spread_ewma(spark, folder),
        compute_reference_ewma(collect_rows(finite_points)),
    )


def test_ewma_matches_reference_hours_after_extreme_value(spark):
    rows = [
        point(-1, 1e300),
        *(point(second, 0.05) for second in range(0, 40_000, 599)),
    ]
    points = make_df(spark, rows, POINT_WRITE_SCHEMA).select(
        "measurement", "point_time", "avg_spread"
    )
    assert_same_rows(compute_ewma(points), compute_reference_ewma(collect_rows(points)))


def compute_reference_clipping(folder: str) -> list[tuple]:
    columns = "symbol, quote_date, spread"
    quotes = query_to_pandas(
        f"SELECT {columns} FROM {shared_sql.IDENTIFIED_QUOTES} WHERE isfinite(spread)",
        folder,
    )
    result = []
    for key, day_quotes in quotes.groupby(["symbol", "quote_date"]):
        values = day_quotes["spread"].to_numpy()
        n_passes = 0
        while not (
            is_inlier := abs(values - values.mean()) <= 3 * values.std() + 1e-9
        ).all():
            values, n_passes = values[is_inlier], n_passes + 1
        result.append(
            (
                *key,
                len(day_quotes),
                len(values),
                n_passes,
                values.min(),
                values.max(),
                values.mean(),
            )
        )
    return result


def test_sigma_clipping_matches_reference(spark, folder):
    assert_same_rows(
        research.spread_sigma_clipping(spark, folder),
        compute_reference_clipping(folder),
    )


def test_sigma_clipping_matches_reference_above_task_row_limit(
    spark, awkward, configure
):
    configure(MAX_TASK_GROUP_ROWS.key, 28)
    assert_same_rows(
        research.spread_sigma_clipping(spark, awkward),
        compute_reference_clipping(awkward),
    )


def compute_reference_segments(folder: str) -> list[tuple]:
    def cost(values):
        return ((values - values.mean()) ** 2).sum()

    def split_segment(segment):
        values = segment["level"].to_numpy()
        gains = {
            split: round(cost(values) - cost(values[:split]) - cost(values[split:]), 6)
            for split in range(5, len(values) - 4)
        }
        best_split = max(gains, key=gains.get, default=None)
        if best_split is not None and gains[best_split] > 2:
            return split_segment(segment[:best_split]) + split_segment(
                segment[best_split:]
            )
        first_minute, last_minute = (
            segment["minute_start"].iloc[index].to_pydatetime() for index in (0, -1)
        )
        return [
            (
                segment["symbol"].iloc[0],
                first_minute,
                last_minute,
                len(values),
                values.mean(),
            )
        ]

    return [
        segment
        for _, group in levels(folder).groupby("symbol")
        for segment in split_segment(group)
    ]


def test_change_points_match_reference(spark, folder):
    assert_same_rows(
        research.spread_change_points(spark, folder), compute_reference_segments(folder)
    )


def test_change_points_match_reference_above_task_row_limit(
    spark, awkward, as_if_large, configure
):
    configure(MAX_TASK_GROUP_ROWS.key, 14)
    assert_same_rows(
        research.spread_change_points(spark, awkward),
        compute_reference_segments(awkward),
    )


def test_comovement_groups_match_reference(spark, folder):
    pivoted = levels(folder).pivot(
        index="minute_start", columns="symbol", values="level"
    )
    groups = {symbol: {symbol} for symbol in pivoted}
    degrees = dict.fromkeys(pivoted, 0)
    for a, b in combinations(pivoted, 2):
        overlap = pivoted[[a, b]].dropna()
        is_comparable = len(overlap) >= 15 and overlap.std(ddof=0).min() > 1e-9
        if is_comparable and round(overlap[a].corr(overlap[b]), 6) >= 0.6:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (symbol, min(group), len(group), degrees[symbol])
        for symbol, group in groups.items()
    ]
    assert_same_rows(research.spread_comovement_groups(spark, folder), expected)


def test_peers_exclude_constant_or_short_overlaps_and_break_ties_by_symbol(spark):
    def make_series(symbol, spread_values):
        return [
            quote(60 * minute, ask=100 + spread, symbol=symbol)
            for minute, spread in enumerate(spread_values)
        ]

    varying_spreads = [0.01 * (1 + minute % 7) for minute in range(20)]
    tied_symbols = [f"T{index:02}" for index in range(30)]
    rows = make_series("FLAT", [0.07] * 20 + [0.93] * 9) + make_series(
        "SHORT", varying_spreads[:14]
    )
    quotes = make_df(
        spark,
        rows
        + [
            row
            for symbol in tied_symbols
            for row in make_series(symbol, varying_spreads)
        ],
    )
    expected = [
        (symbol, rank, peer, 20, 1.0)
        for symbol in tied_symbols
        for rank, peer in enumerate(
            [other for other in tied_symbols if other != symbol][:3], 1
        )
    ]
    assert_same_rows(comovement.top_correlated_peers(quotes), expected)
    singleton_rows = [("FLAT", "FLAT", 1, 0), ("SHORT", "SHORT", 1, 0)]
    connected_rows = [(symbol, "T00", 30, 29) for symbol in tied_symbols]
    assert_same_rows(
        comovement.comovement_groups(quotes), singleton_rows + connected_rows
    )


def test_connected_components_handles_long_chains(spark):
    nodes = spark.range(120)
    edges = nodes.where("id NOT IN (79, 118, 119)").selectExpr("id AS a", "id + 1 AS b")
    components = (
        connected_components(nodes, edges, "id").toPandas().groupby("component")["id"]
    )
    assert sorted(components.apply(sorted)) == [
        list(range(80)),
        list(range(80, 119)),
        [119],
    ]


def test_regression_matches_numpy_least_squares(spark, folder):
    minute_features = query_to_pandas(
        f"""SELECT symbol, avg(ln(1 + bps)) AS level, 1.0::DOUBLE AS one, ln(count(*)) AS activity,
                   avg(ln(bid_size::BIGINT + ask_size)) AS depth
            FROM {shared_sql.TRADABLE_QUOTES} WHERE bid_size > 0 AND ask_size > 0
            GROUP BY symbol, minute_start""",
        folder,
    )
    expected = []
    for symbol, group in minute_features.groupby("symbol"):
        if len(group) >= 20:
            coefficients, [rss], _, _ = np.linalg.lstsq(
                group[["one", "activity", "depth"]], group["level"]
            )
            expected.append(
                (symbol, len(group), *coefficients, math.sqrt(rss / len(group)))
            )
    assert_same_rows(research.spread_activity_depth_fit(spark, folder), expected)


def test_approx_percentiles_are_within_rank_error(spark, folder):
    by_symbol = query_to_pandas(
        f"SELECT symbol, bps FROM {shared_sql.TRADABLE_QUOTES}", folder
    ).groupby("symbol")
    estimates = collect_rows(spreads.approx_spread_percentiles(spark, folder))
    assert {row[:2] for row in estimates} == set(by_symbol.size().items())
    for symbol, n, *percentiles in estimates:
        values = by_symbol.get_group(symbol)["bps"]
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (values < estimate).sum() <= (quantile + 0.005) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * n - 1


def test_approx_distinct_price_pairs_are_within_five_percent(spark, folder):
    groups = query_to_pandas(
        f"SELECT * FROM {shared_sql.TRADABLE_QUOTES}", folder
    ).groupby(["symbol", "quote_date"])
    result = spreads.approx_distinct_price_pairs(spark, folder)
    actual = {row[:2]: row[2:] for row in collect_rows(result)}
    cumulative_pairs = {}
    for (symbol, date), day_quotes in groups:
        pairs = set(zip(day_quotes["bid_price"], day_quotes["ask_price"]))
        cumulative_pairs[symbol] = cumulative_pairs.get(symbol, set()) | pairs
        n_quotes, *estimates = actual.pop((symbol, date))
        assert n_quotes == len(day_quotes)
        assert estimates == pytest.approx(
            [len(pairs), len(cumulative_pairs[symbol])], rel=0.05, abs=3
        )
    assert not actual


def test_approx_busiest_symbols_include_all_heavy_hitters(spark, folder):
    counts = run_sql(
        f"""SELECT date_trunc('hour', received_at) AS hour, symbol, count(*),
                   (sum(count(*)) OVER (PARTITION BY hour))::BIGINT
            FROM {shared_sql.QUOTES} WHERE symbol IS NOT NULL GROUP BY 1, 2""",
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(spreads.approx_busiest_symbols(spark, folder))
    }
    for hour, symbol, n, total in collect_rows(counts):
        if (hour, symbol) in actual:
            assert n >= 0.02 * total
            assert actual.pop((hour, symbol)) == (
                pytest.approx(n, abs=0.01 * total),
                total,
            )
        else:
            assert n < 0.03 * total
    assert not actual
