"""Boundary tests at or near each threshold, with hand-computed expected values."""

import math

import pytest

from quotegauge.models import change_points, comovement, regression
from quotegauge.operators import (
    distributions,
    market_state,
    sequences,
    series,
    store_audits,
)
from quotegauge.schemas import POINT_WRITE_SCHEMA
from quotegauge.session import MAX_TASK_GROUP_ROWS
from tests.builders import NAN, at, make_df, to_epoch_nanos, point, quote
from tests.comparison import assert_same_rows, collect_rows


def make_quote_with_log_spread(minute: int, log_spread: float, **overrides) -> dict:
    """Build a quote whose log relative spread, ln(1 + bps), equals ``log_spread``."""
    half_spread = 100 * math.expm1(log_spread) / 20_000
    return quote(60 * minute, 100 - half_spread, 100 + half_spread, **overrides)


def test_fills_only_gaps_up_to_one_minute(spark):
    points = make_df(
        spark, [point(-30, 0.0), point(30, 60.0), point(91, 5.0)], POINT_WRITE_SCHEMA
    )
    filled = [(at(second - 30), True, 0.0, float(second)) for second in range(1, 60)]
    stored = [
        (at(-30), False, 0.0, 0.0),
        (at(30), False, 60.0, 60.0),
        (at(91), False, 5.0, 5.0),
    ]
    assert_same_rows(series.fill_gaps(points).drop("measurement"), filled + stored)


@pytest.mark.parametrize(("spread", "spikes"), [(5.0, 0), (5.001, 1)])
def test_spike_requires_z_score_above_three(spark, spread, spikes):
    baseline = [point(-301, 99.0), point(-300, 1.0), point(-2, 2.0), point(-1, 3.0)]
    points = make_df(spark, [*baseline, point(0, spread)], POINT_WRITE_SCHEMA)
    assert series.detect_spikes(points, min_points=3).count() == spikes


def test_baseline_stddev_requires_two_points(spark):
    points = make_df(
        spark, [point(0, 1.0), point(1, 3.0), point(2, 9.0)], POINT_WRITE_SCHEMA
    )
    baselines = series.with_baseline(points, 2).select("baseline_mean", "baseline_sd")
    assert_same_rows(baselines, [(None, None), (1.0, None), (2.0, math.sqrt(2))])


def test_autocorrelation_is_null_if_one_side_is_constant(spark):
    points = make_df(
        spark, [point(0), point(1), point(2), point(3, 0.9)], POINT_WRITE_SCHEMA
    )
    assert collect_rows(series.compute_autocorrelation(points)) == [
        ("desk", 1, 3, None)
    ]


def test_histogram_bins_ignore_floating_point_noise(spark):
    prices = [(100.0, 100.02), (0.5001, 0.5), (1e9, 1.0), (1.0, 1e9)]
    bins = distributions.compute_cent_histogram(
        make_df(spark, [quote(None, *pair) for pair in prices])
    )
    assert_same_rows(
        bins.select("spread_cents", "cumulative_share"), [(-1, 0.5), (2, 1.0)]
    )


def test_time_weighted_spread_uses_last_tied_quote_at_minute_boundary(spark):
    quotes = make_df(
        spark, [quote(0, ask=109.0), quote(0, ask=101.0), quote(45, ask=105.0)]
    )
    expected = [("AAA", at(0), 60 * 10**9, 2.0), ("AAA", at(60), 45 * 10**9, 5.0)]
    assert_same_rows(sequences.compute_time_weighted_spreads(quotes), expected)


@pytest.mark.parametrize(("delay", "took"), [(0, 60 * 10**9), (1, None)])
def test_nested_shocks_recover_independently(spark, delay, took):
    asks = [100.02, 100.06, 100.18, 100.10, 100.09]
    quotes = [quote(second, ask=ask) for second, ask in enumerate(asks)]
    quotes.append(quote(0, ask=100.03, ts_ns=to_epoch_nanos(at(61)) + delay))
    shocks = sequences.compute_shock_recoveries(make_df(spark, quotes)).drop(
        "symbol", "ts_ns"
    )
    assert_same_rows(shocks, [(1, 0.02, 0.06, took), (2, 0.06, 0.18, 2 * 10**9)])


def test_exchange_price_expires_after_fifteen_seconds_or_on_withdrawal(spark):
    competing_venue = {"bid_exchange": "K", "ask_exchange": "K"}
    quotes = [quote(-1, 100.1, 100.2, **competing_venue), quote(13), quote(14)]
    quotes += [
        quote(15, 100.1, 100.25, **competing_venue),
        quote(16, NAN, 100.25, **competing_venue),
    ]
    best_prices = market_state.compute_best_prices(make_df(spark, quotes))
    expected_exchanges = {-1: "KK", 13: "KK", 14: "VV", 15: "KK", 16: "VK"}
    assert_same_rows(
        best_prices.select("window_start", "best_bid_exchange", "best_ask_exchange"),
        [(at(second), *exchanges) for second, exchanges in expected_exchanges.items()],
    )


def test_reconciliation_assigns_one_status_per_point(spark):
    expected = [
        point(0),
        point(1, NAN),
        *(point(second, size=2) for second in (2, 3, 4, 5)),
    ]
    stored = [
        point(0, 0.5 + 1e-12),
        point(1, NAN),
        point(2, None, 2),
        point(3),
        point(4, size=3),
    ]
    stored += [point(6), point(-1)]
    tables = (make_df(spark, rows, POINT_WRITE_SCHEMA) for rows in (expected, stored))
    assert collect_rows(store_audits.reconcile_points(*tables)) == [
        ("desk", at(0).date(), 6, 2, 1, 1, 1, 1, 1)
    ]


@pytest.mark.parametrize("task_rows", [6, 100])
@pytest.mark.parametrize(("gain", "segments"), [(2, 1), (2.00001, 2)])
def test_segment_split_requires_gain_above_minimum(
    spark, configure, task_rows, gain, segments
):
    configure(MAX_TASK_GROUP_ROWS.key, task_rows)
    step = math.sqrt(gain / 2.5)
    quotes = [
        make_quote_with_log_spread(minute, 2 + step * (minute >= 5))
        for minute in range(10)
    ]
    assert (
        change_points.find_stable_segments(make_df(spark, quotes)).count() == segments
    )


def test_correlation_threshold_is_inclusive(spark):
    square_waves = [((-1) ** minute, (-1) ** (minute // 2)) for minute in range(16)]
    quotes = [
        make_quote_with_log_spread(minute, 3 + fast)
        for minute, (fast, _) in enumerate(square_waves)
    ]
    for minute, (fast, slow) in enumerate(square_waves):
        quotes.append(
            make_quote_with_log_spread(
                minute, 3 + 0.6 * fast + 0.8 * slow, symbol="BBB"
            )
        )
    groups = comovement.comovement_groups(make_df(spark, quotes))
    assert_same_rows(groups, [("AAA", "AAA", 2, 1), ("BBB", "AAA", 2, 1)])


def test_regression_requires_twenty_minutes_and_non_constant_features(spark):
    quotes = [
        make_quote_with_log_spread(minute, 1 + minute / 10) for minute in range(20)
    ]
    quotes += [{**row, "symbol": "BBB"} for row in quotes[:19]]
    fits = regression.fit_activity_depth(make_df(spark, quotes))
    assert collect_rows(fits) == [("AAA", 20, None, None, None, None)]
