"""Check reports on small synthetic datasets against hand-computed expected values."""

import math
from datetime import date

import pytest

from quotegauge.plans import audits, charts, market, spreads, upkeep
from tests.awkward import write_recording
from tests.builders import (
    INF,
    NAN,
    T0,
    at,
    to_epoch_nanos,
    encode_payload,
    point,
    quote,
    record,
)
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86_400
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on a recording that contains only the given rows."""
    return lambda plan, **tables: plan(spark, write_recording(tmp_path, tables))


def make_quote_with_spread(seconds: float, spread: float, **overrides) -> dict:
    """Build a quote with a mid price of 100, so a spread of 1 equals 100 basis points."""
    return quote(seconds, 100 - spread / 2, 100 + spread / 2, **overrides)


def test_moving_average(run):
    writes = [point(0, 9.0), point(0, 1.0, batch=1), point(14, 2.0, 3), point(15, 4.0)]
    writes.append(point(40, NAN))
    assert_same_rows(
        run(charts.moving_average_15s, point_writes=writes).drop("measurement"),
        [
            (at(0), 1, 1.0, 1.0, 1.0, 1.0),
            (at(14), 2, 1.5, 1.5, 1.5, 2.0),
            (at(15), 2, 3.0, 3.0, 3.0, 2.0),
            (at(40), 1, None, None, None, 1.0),
        ],
    )


def test_downsampling(run):
    writes = [
        point(0, 1.0, 100),
        point(7, INF),
        point(14, 2.0),
        point(15, 4.0),
        point(15, 4.0),
    ]
    assert_same_rows(
        run(charts.downsample_mean_15s, point_writes=writes),
        [
            ("desk", at(0), 3, 1.5, 1.5, 1.5, 34.0),
            ("desk", at(15), 1, 4.0, 4.0, 4.0, 1.0),
        ],
    )


def test_extreme_points(run):
    writes = [
        *map(point, [0, 1, 2, 3, 4, 299, 300], [1.0, 5.0, 5.0, 1.0, 2.0, NAN, 7.0])
    ]
    assert_same_rows(
        run(charts.chart_extreme_points, point_writes=writes).drop("measurement"),
        [
            (at(0), T0, 1.0, True, False, True, False),
            (at(1), T0, 5.0, False, False, False, True),
            (at(4), T0, 2.0, False, True, False, False),
            (at(300), at(300), 7.0, True, True, True, True),
        ],
    )


def test_dedup_keeps_first_delivery(run):
    duplicates = [quote(0, ask=NAN, received_at=at(second)) for second in (5, 2, 2)]
    distinct_quotes = [quote(None, conditions=[]), quote(None, conditions=None)]
    assert_same_rows(
        run(upkeep.quote_dedup, feed_quotes=duplicates + distinct_quotes).drop(
            "symbol"
        ),
        [
            (1, to_epoch_nanos(T0), at(2), 3, at(5)),
            (3, None, T0, 1, T0),
            (4, None, T0, 1, T0),
        ],
    )


def test_validation_report(run):
    valid_payload = encode_payload(quote(0, ask=NAN))
    payloads = [None, b"", b"[]", b"null", b"{}", b'{"timestamp":1}', valid_payload]
    records = [record(payload, offset) for offset, payload in enumerate(payloads)]
    assert_same_rows(
        run(audits.topic_validation_report, topic_records=records).drop(
            "topic", "msg_date"
        ),
        [
            ("empty", 2, 0),
            ("malformed", 2, 6),
            ("no_time", 1, 2),
            ("no_spread", 1, 15),
            ("ok", 1, len(valid_payload)),
        ],
    )


def test_contiguous_offset_ranges(run):
    records = [record(None, offset, msg_time=at(-offset)) for offset in (4, 5, 6, 9)]
    records.append(record(None, 7, topic_partition=1))
    assert_same_rows(
        run(audits.topic_offset_audit, topic_records=records).drop("topic"),
        [
            (0, 4, 6, 3, None, at(-6), at(-4)),
            (0, 9, 9, 1, 2, at(-9), at(-9)),
            (1, 7, 7, 1, None, T0, T0),
        ],
    )


def test_partition_load(run):
    records = [
        record(b"ab", offset, msg_time=at(second))
        for offset, second in enumerate([0, 0.9, 1, 3_600])
    ]
    records.append(record(None, topic_partition=1))
    assert_same_rows(
        run(audits.topic_partition_load, topic_records=records).drop("topic"),
        [(T0, 0, 3, 6, 2, 0.75), (T0, 1, 1, 0, 1, 0.25), (at(3_600), 0, 1, 2, 1, 1.0)],
    )


def test_revision_audit(run):
    sizes_and_batches = [(2, 0), (2, 0), (2, 1), (5, 2), (1, 3)]
    writes = [
        point(1),
        *(point(0, NAN, size, batch) for size, batch in sizes_and_batches),
    ]
    actual = run(audits.store_revision_audit, point_writes=writes)
    assert_same_rows(actual, [("desk", FIRST, 6, 2, 1, 1, 2, 1, 4)])


def test_daily_quality(run):
    prices = [(None, NAN), (0.0, INF), (1.0, 0.0), (2.0, 1.0), (1.0, 1.0), (1.0, 2.0)]
    quotes = [quote(None, bid_size=0), *(quote(0, *pair) for pair in prices)]
    actual = run(audits.quote_quality_daily, feed_quotes=quotes)
    assert_same_rows(actual, [("AAA", FIRST, 7, 1, 1, 1, 1, 1, 2, 1, 1)])


def test_latency(run):
    delays = [-0.5, *(1 + micros / 1e6 for micros in range(-97, 2)), 30]
    quotes = [quote(-delay, received_at=T0, tape=None) for delay in delays]
    assert_same_rows(
        run(audits.feed_latency_by_minute, feed_quotes=quotes),
        [(None, T0, 101, 1, 2, -500_000, 999_952, 1_000_001, 30_000_000)],
    )


def test_watermark_losses(run):
    quotes = [quote(second, received_at=T0) for second in (100, 99.5, 98, 98.5, 84)]
    losses_by_delay = {
        0: (4, 3),
        1: (3, 2),
        5: (1, 1),
        15: (1, 1),
        60: (0, 0),
        300: (0, 0),
    }
    assert_same_rows(
        run(audits.watermark_loss_by_delay, feed_quotes=quotes),
        [
            (delay, 5, n_lost, n_windows, n_lost / 5)
            for delay, (n_lost, n_windows) in losses_by_delay.items()
        ],
    )


def test_late_revisions(run):
    quotes = [
        make_quote_with_spread(0.5, 1, received_at=at(2)),
        make_quote_with_spread(0, 3, received_at=at(2.000001)),
        make_quote_with_spread(1, 1),
    ]
    quotes.append(quote(5, ask=None, received_at=at(9)))
    assert_same_rows(
        run(audits.late_quote_revisions, feed_quotes=quotes),
        [
            ("AAA", T0, 1, 2, 1.0, 2.0, at(2.000001)),
            ("AAA", at(5), 0, 1, None, None, at(9)),
        ],
    )


def test_outages(run):
    quotes = [
        quote(0),
        quote(9, symbol=None),
        quote(19),
        quote(19),
        quote(SECONDS_PER_DAY + 50),
    ]
    actual = run(audits.feed_outages, feed_quotes=quotes)
    assert_same_rows(
        actual, [(to_epoch_nanos(at(9)), to_epoch_nanos(at(19)), 10**10, FIRST)]
    )


def test_timeframes(run):
    quotes = [
        make_quote_with_spread(0, 1),
        make_quote_with_spread(1, 2),
        quote(14, ask=None),
        make_quote_with_spread(15, 6),
    ]
    longer_timeframe_rows = [
        (timeframe, T0, 1.0, 6.0, 3.0, 4)
        for timeframe in (60, 900, 3_600, SECONDS_PER_DAY)
    ]
    assert_same_rows(
        run(spreads.spread_timeframes, feed_quotes=quotes).drop("symbol"),
        [
            (15, T0, 1.0, 2.0, 1.5, 3),
            (15, at(15), 6.0, 6.0, 6.0, 1),
            *longer_timeframe_rows,
        ],
    )


def test_liquidity_ranking(run):
    quotes = [
        make_quote_with_spread(0, 1),
        make_quote_with_spread(0, 3, ask_size=13),
        make_quote_with_spread(0, 2, symbol="B", bid_size=0),
    ]
    quotes.append(make_quote_with_spread(0, 4, symbol="C"))
    assert_same_rows(
        run(spreads.liquidity_ranking_daily, feed_quotes=quotes),
        [
            (FIRST, "AAA", 2, 200.0, 250.0, 10.0, 1),
            (FIRST, "B", 1, 200.0, None, None, 1),
            (FIRST, "C", 1, 400.0, 400.0, 5.0, 3),
        ],
    )


def test_daily_percentiles(run):
    quotes = [
        make_quote_with_spread(0, 1),
        make_quote_with_spread(0, 1),
        make_quote_with_spread(0, 11),
        make_quote_with_spread(SECONDS_PER_DAY, 2),
    ]
    assert_same_rows(
        run(spreads.spread_percentiles_daily, feed_quotes=quotes),
        [("AAA", FIRST, 3, 1.0, 1.0, 6.0, 10.0, 10.8), ("AAA", SECOND, 1, *[2.0] * 5)],
    )


def test_intraday_profile(run):
    quotes = [
        make_quote_with_spread(0, 1),
        make_quote_with_spread(299, 3),
        make_quote_with_spread(SECONDS_PER_DAY, 4),
        make_quote_with_spread(300, 1),
    ]
    assert_same_rows(
        run(spreads.intraday_spread_profile, feed_quotes=quotes),
        [("AAA", 0, 3, 2, 300.0, 1.5), ("AAA", 5, 1, 1, 100.0, 0.5)],
    )


def test_widest_spread_seconds(run):
    quotes = [
        make_quote_with_spread(11.5, 2),
        *(make_quote_with_spread(second, 1) for second in range(12)),
    ]
    assert_same_rows(
        run(spreads.widest_spread_seconds, feed_quotes=quotes).drop(
            "symbol", "quote_date"
        ),
        [
            (1, at(11), 2.0, 2),
            *((second + 2, at(second), 1.0, 1) for second in range(9)),
        ],
    )


def test_venue_subtotals(run):
    quotes = [
        make_quote_with_spread(0, 0),
        make_quote_with_spread(None, 2, tape=None, symbol=None),
    ]
    expected = []
    for grouping_id, venues in enumerate(
        [("V", "V"), ("V", None), (None, "V"), (None, None)]
    ):
        expected += [
            (grouping_id, "C", *venues, 1, 1, 1, 0.0, 0.0),
            (grouping_id, None, *venues, 1, 0, 0, 200.0, 200.0),
            (grouping_id + 4, None, *venues, 2, 1, 1, 100.0, 200.0),
        ]
    assert_same_rows(run(spreads.spread_by_venue, feed_quotes=quotes), expected)


def test_spread_by_condition(run):
    conditions_by_spread = {1: ["R", "R"], 2: ["r", None, "R"], 6: ["R"], 8: [None]}
    quotes = [
        make_quote_with_spread(0, spread, conditions=codes)
        for spread, codes in conditions_by_spread.items()
    ]
    assert_same_rows(
        run(spreads.spread_by_condition, feed_quotes=quotes).drop("symbol"),
        [("R", 3, 0.75, 3.0, 2.0), ("r", 1, 0.25, 2.0, 2.0), (None, 1, 0.25, 8.0, 8.0)],
    )


def test_day_over_day_shift(run):
    quotes = [
        *(make_quote_with_spread(0, spread) for spread in (1, 2, 3, 4)),
        make_quote_with_spread(2 * SECONDS_PER_DAY, 3),
        make_quote_with_spread(2 * SECONDS_PER_DAY, 5),
    ]
    actual = run(spreads.spread_shift_day_over_day, feed_quotes=quotes)
    assert_same_rows(actual, [("AAA", THIRD, FIRST, 2, 4, 4.0, 2.5, 0.5)])


def test_minute_bars(run):
    quotes = [
        quote(59, 49.0, 51.0),
        quote(0, 99.5, 100.5),
        quote(0, 198.0, 202.0),
        make_quote_with_spread(60, 1),
    ]
    variance = math.log(2) ** 2 + math.log(4) ** 2
    assert_same_rows(
        run(market.quote_bars_1m, feed_quotes=quotes),
        [
            ("AAA", T0, 1.0, 4.0, 1.0, 2.0, 100.0, 200.0, 50.0, 50.0, 3, variance),
            ("AAA", at(60), *[1.0] * 4, *[100.0] * 4, 1, 0.0),
        ],
    )


def test_locked_and_crossed_episodes(run):
    quotes = [
        make_quote_with_spread(0, 0),
        quote(1, ask=None),
        make_quote_with_spread(2, -1),
        make_quote_with_spread(3, 1),
        make_quote_with_spread(4, 0),
    ]
    assert_same_rows(
        run(market.locked_crossed_episodes, feed_quotes=quotes).drop("symbol"),
        [
            (0, to_epoch_nanos(T0), to_epoch_nanos(at(3)), 2, 1, -1.0),
            (4, to_epoch_nanos(at(4)), None, 1, 0, 0.0),
        ],
    )


def test_snapshots(run):
    quotes = [
        make_quote_with_spread(10, 1),
        make_quote_with_spread(10, 2),
        make_quote_with_spread(60, 4, symbol="B"),
    ]
    assert_same_rows(
        run(market.prevailing_quote_snapshots, feed_quotes=quotes),
        [
            (at(60), "AAA", 1, 99.0, 101.0, 2.0, 50 * 10**9),
            (at(120), "AAA", 1, 99.0, 101.0, 2.0, 110 * 10**9),
            (at(120), "B", 2, 98.0, 102.0, 4.0, 60 * 10**9),
        ],
    )


def test_venue_best_price_share(run):
    competing_quote = quote(1, 100.1, 100.5, bid_exchange="W", ask_exchange="W")
    actual = run(
        market.venue_best_price_share,
        feed_quotes=[quote(0), competing_quote, quote(2), quote(16)],
    )
    assert_same_rows(
        actual.drop("symbol", "quote_date"),
        [("bid", "V", 2, 0.5), ("bid", "W", 2, 0.5), ("ask", "V", 4, 1.0)],
    )
