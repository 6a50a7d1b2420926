"""Spread reports by time, symbol, venue and condition code."""

from pyspark.sql import DataFrame, SparkSession

from quotegauge.operators import distributions, liquidity, sketches, spread_stats
from quotegauge.plans import shared_sql as sql
from quotegauge.sources.tables import FEED_QUOTES

SPREAD_SERIES_SQL = f"""
SELECT quote_id, symbol, event_time, spread, window_start,
       window_start + INTERVAL 1 SECOND AS window_end
FROM {sql.QUOTES} WHERE ts_ns IS NOT NULL
"""


def quote_spread_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's event time, spread and one-second window."""
    return spread_stats.compute_spread_series(FEED_QUOTES.read(spark, folder))


TIMEFRAMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT symbol, {window_seconds} AS frame_seconds, {sql.truncate_nanos("ts_ns", window_seconds)} AS window_start,
               {sql.METRIC_AGGS}
        FROM {sql.IDENTIFIED_QUOTES} GROUP BY 1, 2, 3"""
    for window_seconds in (15, 60, 900, 3600, 86400)
)


def spread_timeframes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's min/max/avg spread and quote count for 15-second to one-day windows."""
    return spread_stats.compute_timeframe_stats(FEED_QUOTES.read(spark, folder))


DAILY_RANKING_SQL = f"""
WITH sized AS (
    SELECT *, CASE WHEN bid_size > 0 AND ask_size > 0 THEN bid_size::BIGINT + ask_size END AS depth
    FROM {sql.TRADABLE_QUOTES})
SELECT quote_date, symbol, count(*) AS n_quotes, avg(bps) AS avg_bps,
       sum(bps * depth) / sum(depth) AS depth_weighted_bps, avg(depth) AS avg_depth,
       rank() OVER (PARTITION BY quote_date ORDER BY round(avg(bps), 6))::INTEGER AS tight_rank
FROM sized GROUP BY quote_date, symbol
"""


def liquidity_ranking_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rank symbols within each day by average relative spread, tightest first."""
    return liquidity.rank_symbols_by_daily_spread(FEED_QUOTES.read(spark, folder))


DAILY_PERCENTILES_SQL = f"""
SELECT symbol, quote_date, count(*) AS n_quotes, quantile_cont(spread, 0.25) AS p25_spread,
       quantile_cont(spread, 0.5) AS p50_spread, quantile_cont(spread, 0.75) AS p75_spread,
       quantile_cont(spread, 0.95) AS p95_spread, quantile_cont(spread, 0.99) AS p99_spread
FROM {sql.TRADABLE_QUOTES} GROUP BY 1, 2
"""


def spread_percentiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact spread percentiles per symbol and day, which are robust to placeholder prices."""
    return distributions.compute_daily_percentiles(FEED_QUOTES.read(spark, folder))


CENT_HISTOGRAM_SQL = f"""
WITH bins AS (
    SELECT symbol, floor(round(spread * 10000) / 100)::BIGINT AS spread_cents, count(*) AS n_quotes
    FROM {sql.QUOTES}
    WHERE symbol IS NOT NULL AND isfinite(spread)
      AND least(bid_price, ask_price) > 0 AND greatest(bid_price, ask_price) < 1e9
    GROUP BY 1, 2)
SELECT *, n_quotes / sum(n_quotes) OVER stock AS share,
       sum(n_quotes) OVER (stock ORDER BY spread_cents) / sum(n_quotes) OVER stock
           AS cumulative_share
FROM bins WINDOW stock AS (PARTITION BY symbol)
"""


def spread_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of each symbol's spreads in one-cent bins, with cumulative shares."""
    return distributions.compute_cent_histogram(FEED_QUOTES.read(spark, folder))


INTRADAY_PROFILE_SQL = f"""
WITH daily AS (
    SELECT symbol, (hour(event_time) * 60 + minute(event_time) // 5 * 5)::INTEGER AS slot_minute,
           quote_date, count(*) AS n, avg(bps) AS bps
    FROM {sql.TRADABLE_QUOTES} GROUP BY 1, 2, 3)
SELECT symbol, slot_minute, sum(n)::BIGINT AS n_quotes, count(*) AS n_days, avg(bps) AS avg_bps,
       avg(bps) / nullif(avg(avg(bps)) OVER (PARTITION BY symbol), 0) AS relative_level
FROM daily GROUP BY symbol, slot_minute
"""


def intraday_spread_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's average relative spread by time of day, as a measure of trading cost."""
    return liquidity.compute_intraday_profile(FEED_QUOTES.read(spark, folder))


WIDEST_SECONDS_SQL = f"""
WITH seconds AS (
    SELECT symbol, quote_date, window_start, round(max(spread), 4) AS max_spread,
           count(*) AS n_quotes
    FROM {sql.TRADABLE_QUOTES} GROUP BY 1, 2, 3)
SELECT symbol, quote_date,
       row_number() OVER (PARTITION BY symbol, quote_date
                          ORDER BY max_spread DESC, window_start)::INTEGER AS wide_rank,
       window_start, max_spread, n_quotes
FROM seconds QUALIFY wide_rank <= 10
"""


def widest_spread_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten one-second windows with the widest spread for each symbol and day."""
    return liquidity.find_widest_spread_seconds(FEED_QUOTES.read(spark, folder))


VENUE_CUBE_SQL = f"""
SELECT grouping(tape, bid_exchange, ask_exchange)::INTEGER AS rolled_up,
       tape, bid_exchange, ask_exchange, count(*) AS n_quotes, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (ask_price = bid_price) AS n_locked,
       avg({sql.SPREAD_BPS}) AS avg_bps, max({sql.SPREAD_BPS}) AS max_bps
FROM feed_quotes WHERE {sql.IS_TRADABLE}
GROUP BY CUBE (tape, bid_exchange, ask_exchange) HAVING count(*) > 0
"""


def spread_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate relative spreads by tape, bid exchange and ask exchange, with all subtotals."""
    return liquidity.build_venue_cube(FEED_QUOTES.read(spark, folder))


CONDITION_SPREADS_SQL = f"""
WITH listed AS (
    SELECT symbol, spread, list_distinct(conditions) AS codes,
           count(*) OVER (PARTITION BY symbol) AS n_symbol
    FROM {sql.TRADABLE_QUOTES}),
coded AS (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS condition_code FROM listed)
SELECT symbol, condition_code, count(*) AS n_quotes, count(*) / max(n_symbol) AS share,
       avg(spread) AS avg_spread, median(spread) AS median_spread
FROM coded GROUP BY 1, 2
"""


def spread_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spreads by symbol and condition code to help decide which quotes to filter out."""
    return distributions.aggregate_spreads_by_condition(FEED_QUOTES.read(spark, folder))


DAILY_SHIFT_SQL = f"""
WITH spreads AS (SELECT symbol, quote_date AS day, round(spread, 4) AS x FROM {sql.TRADABLE_QUOTES}),
days AS (
    SELECT symbol, day AS quote_date, lag(day) OVER stock AS prev_date,
           count(*) AS n_quotes, lag(count(*)) OVER stock AS prev_quotes,
           median(x) AS median_spread, lag(median(x)) OVER stock AS prev_median_spread
    FROM spreads GROUP BY symbol, day WINDOW stock AS (PARTITION BY symbol ORDER BY day)),
gaps AS (
    SELECT days.*, abs(count(*) FILTER (day = quote_date) OVER up_to / n_quotes
                       - count(*) FILTER (day = prev_date) OVER up_to / prev_quotes) AS gap
    FROM days JOIN spreads ON spreads.symbol = days.symbol AND day IN (quote_date, prev_date)
    WHERE prev_date IS NOT NULL
    WINDOW up_to AS (PARTITION BY days.symbol, quote_date ORDER BY x))
SELECT * EXCLUDE (gap), max(gap) AS ks_distance FROM gaps GROUP BY ALL
"""


def spread_shift_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each symbol's spread distribution drift (KS distance) since its previous quoted day."""
    return distributions.compute_daily_shift(FEED_QUOTES.read(spark, folder))


def approx_spread_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of each symbol's relative spread."""
    return sketches.estimate_percentiles(FEED_QUOTES.read(spark, folder))


def approx_distinct_price_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct bid/ask price pairs for each symbol."""
    return sketches.estimate_distinct_price_pairs(FEED_QUOTES.read(spark, folder))


def approx_busiest_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each hour's top symbols by message volume, for capacity planning."""
    return sketches.estimate_busiest_symbols(FEED_QUOTES.read(spark, folder))
