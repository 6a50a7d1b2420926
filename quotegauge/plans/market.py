"""Time-series reports on each symbol's quotes."""

from pyspark.sql import DataFrame, SparkSession

from quotegauge.operators import market_state, sequences
from quotegauge.plans import shared_sql as sql
from quotegauge.sources.tables import FEED_QUOTES

_EVENT_ORDER_WINDOW = "(PARTITION BY symbol ORDER BY ts_ns, quote_id)"

TIME_WEIGHTED_SQL = f"""
WITH standing AS (
    SELECT symbol, spread, minute_start, ts_ns::HUGEINT AS since,
           least(lead(ts_ns) OVER {_EVENT_ORDER_WINDOW}, ts_ns::HUGEINT + 60000000000) AS until
    FROM {sql.TRADABLE_QUOTES}),
touched AS (
    SELECT * REPLACE (unnest([minute_start, minute_start + INTERVAL 1 MINUTE]) AS minute_start)
    FROM standing),
pieces AS (
    SELECT *, epoch_us(minute_start)::HUGEINT * 1000 AS edge,
           least(until, edge + 60000000000) - greatest(since, edge) AS covered
    FROM touched)
SELECT symbol, minute_start, sum(covered)::BIGINT AS covered_ns,
       sum(spread * covered) / sum(covered) AS weighted_spread
FROM pieces WHERE covered > 0 GROUP BY 1, 2
"""


def time_weighted_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return average spreads per minute, time-weighted so that quote bursts don't dominate."""
    return sequences.compute_time_weighted_spreads(FEED_QUOTES.read(spark, folder))


MINUTE_BARS_SQL = f"""
WITH mids AS (SELECT *, round((bid_price + ask_price) / 2, 6) AS mid FROM {sql.TRADABLE_QUOTES}),
moves AS (
    SELECT *, row_number() OVER bar AS nth, ln(mid / lag(mid) OVER bar) AS move
    FROM mids WINDOW bar AS (PARTITION BY symbol, minute_start ORDER BY ts_ns, quote_id))
SELECT symbol, minute_start, arg_min(spread, nth) AS open_spread, max(spread) AS high_spread,
       min(spread) AS low_spread, arg_max(spread, nth) AS close_spread,
       arg_min(mid, nth) AS open_mid, max(mid) AS high_mid, min(mid) AS low_mid,
       arg_max(mid, nth) AS close_mid, count(*) AS n_quotes,
       coalesce(sum(move * move), 0) AS realized_variance
FROM moves GROUP BY 1, 2
"""


def quote_bars_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-minute OHLC bars of spread and mid price, with realized price variance."""
    return sequences.build_minute_bars(FEED_QUOTES.read(spark, folder))


LOCKED_PERIODS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER {_EVENT_ORDER_WINDOW} AS nth, lead(ts_ns) OVER {_EVENT_ORDER_WINDOW} AS next_ns,
           count(*) FILTER (ask_price > bid_price) OVER {_EVENT_ORDER_WINDOW} AS spell
    FROM {sql.IDENTIFIED_QUOTES}
    WHERE isfinite(bid_price) AND isfinite(ask_price) AND least(bid_price, ask_price) > 0)
SELECT arg_min(quote_id, nth) AS first_quote_id, symbol, min(ts_ns) AS start_ns,
       arg_max_null(next_ns, nth) AS end_ns, count(*) AS n_quotes,
       count(*) FILTER (ask_price < bid_price) AS n_crossed, min(spread) AS min_spread
FROM numbered WHERE ask_price <= bid_price GROUP BY symbol, spell
"""


def locked_crossed_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period in which a symbol's spread was zero or negative, with its end time."""
    return sequences.find_locked_or_crossed_periods(FEED_QUOTES.read(spark, folder))


SHOCK_RECOVERIES_SQL = f"""
WITH widths AS (
    SELECT quote_id, symbol, ts_ns, minute_start, row_number() OVER {_EVENT_ORDER_WINDOW} AS nth,
           round(spread * 10000) AS width, lag(round(spread * 10000)) OVER {_EVENT_ORDER_WINDOW} AS base
    FROM {sql.TRADABLE_QUOTES}),
shocks AS (
    SELECT *, unnest([minute_start, minute_start + INTERVAL 1 MINUTE]) AS searched
    FROM widths WHERE base > 0 AND width >= 3 * base)
SELECT s.quote_id, s.symbol, s.ts_ns, s.base / 10000 AS base_spread,
       s.width / 10000 AS shock_spread,
       min(w.ts_ns - s.ts_ns) FILTER (w.nth > s.nth AND w.width <= 1.5 * s.base
                                      AND w.ts_ns - s.ts_ns <= 60000000000) AS recovery_ns
FROM shocks s JOIN widths w ON w.symbol = s.symbol AND w.minute_start = s.searched
GROUP BY 1, 2, 3, 4, 5
"""


def spread_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return spread shocks (sudden widenings) and their recovery times."""
    return sequences.compute_shock_recoveries(FEED_QUOTES.read(spark, folder))


MINUTE_SNAPSHOTS_SQL = f"""
WITH standing AS (SELECT *, lead(event_time) OVER {_EVENT_ORDER_WINDOW} AS replaced_at FROM {sql.TRADABLE_QUOTES}),
snapshots AS (SELECT DISTINCT minute_start + INTERVAL 1 MINUTE AS snapshot_time FROM standing)
SELECT snapshot_time, symbol, quote_id, bid_price, ask_price, spread,
       try_cast(epoch_us(snapshot_time)::HUGEINT * 1000 - ts_ns AS BIGINT) AS age_ns
FROM snapshots JOIN standing
  ON event_time < snapshot_time AND snapshot_time <= coalesce(replaced_at, 'infinity')
"""


def prevailing_quote_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's prevailing quote and its age at the end of every active minute."""
    return market_state.build_minute_snapshots(FEED_QUOTES.read(spark, folder))


def _best_side_sql(side: str, sort_order: str) -> str:
    return f"""(
    SELECT symbol, seen_at AS window_start, price AS best_{side}, venue AS best_{side}_exchange
    FROM (SELECT symbol, seen_at, {side}_exchange AS venue, {side}_price AS price
          FROM visible WHERE {side}_exchange <> ''
          QUALIFY row_number() OVER (PARTITION BY symbol, seen_at, {side}_exchange
                                     ORDER BY ts_ns DESC, quote_id DESC) = 1)
    WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, seen_at
                               ORDER BY price {sort_order}, venue) = 1)"""


BEST_PRICES_SQL = f"""
WITH visible AS (
    SELECT *, window_start + to_seconds(unnest(range(15))) AS seen_at FROM {sql.IDENTIFIED_QUOTES})
SELECT *, best_ask - best_bid AS spread
FROM (SELECT DISTINCT symbol, window_start FROM {sql.IDENTIFIED_QUOTES})
LEFT JOIN {_best_side_sql("bid", "DESC")} USING (symbol, window_start)
LEFT JOIN {_best_side_sql("ask", "ASC")} USING (symbol, window_start)
"""


def consolidated_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spread between the best bid and ask across exchanges, per symbol and second."""
    return market_state.compute_best_prices(FEED_QUOTES.read(spark, folder))


BEST_PRICE_SHARES_SQL = f"""
WITH leads AS (
    SELECT symbol, window_start::DATE AS quote_date, unnest(['bid', 'ask']) AS side,
           unnest([best_bid_exchange, best_ask_exchange]) AS exchange
    FROM ({BEST_PRICES_SQL}))
SELECT symbol, quote_date, side, exchange, count(*) AS n_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, quote_date, side) AS share
FROM leads WHERE exchange IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def venue_best_price_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often each exchange has the best price, showing what a single-exchange feed misses."""
    return market_state.compute_best_price_shares(
        market_state.compute_best_prices(FEED_QUOTES.read(spark, folder))
    )
