"""Iterative and machine learning analyses of the recorded data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quotegauge.models import (
    anomalies,
    change_points,
    clipping,
    clusters,
    comovement,
    forecast,
    regimes,
    regression,
    widening,
)
from quotegauge.plans import shared_sql as sql
from quotegauge.plans.parameters import TEST_START
from quotegauge.sources.tables import FEED_QUOTES, read_latest_points

log = logging.getLogger(__name__)


def spread_sigma_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's daily mean spread after removing outliers by sigma clipping."""
    return clipping.sigma_clip_spreads(FEED_QUOTES.read(spark, folder))


CLOSEST_PEERS_SQL = f"""
WITH levels AS (
    SELECT symbol, minute_start, avg(ln(1 + bps)) AS level FROM {sql.TRADABLE_QUOTES} GROUP BY 1, 2),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_minutes, corr(a.level, b.level) AS correlation
    FROM levels a JOIN levels b ON a.minute_start = b.minute_start AND a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 15 AND least(stddev_pop(a.level), stddev_pop(b.level)) > 1e-9)
SELECT symbol, row_number() OVER (PARTITION BY symbol
                                  ORDER BY round(correlation, 6) DESC, peer)::INTEGER AS peer_rank,
       peer, n_minutes, correlation
FROM pairs QUALIFY peer_rank <= 3
"""


def spread_correlation_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's top three peers by spread correlation."""
    return comovement.top_correlated_peers(FEED_QUOTES.read(spark, folder))


def spread_comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols that are linked, directly or transitively, by correlated spreads."""
    return comovement.comovement_groups(FEED_QUOTES.read(spark, folder))


def spread_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each symbol's history at change points into segments of stable spread."""
    return change_points.find_stable_segments(FEED_QUOTES.read(spark, folder))


ACTIVITY_DEPTH_FIT_SQL = f"""
WITH minutes AS (
    SELECT symbol, avg(ln(1 + bps)) AS y, ln(count(*)) AS a,
           avg(ln(bid_size::BIGINT + ask_size)) AS d
    FROM {sql.TRADABLE_QUOTES} WHERE bid_size > 0 AND ask_size > 0 GROUP BY symbol, minute_start),
fits AS (
    SELECT symbol, count(*) AS n_minutes, var_pop(a) * var_pop(d) - covar_pop(a, d) ** 2 AS det,
           (var_pop(d) * covar_pop(a, y) - covar_pop(a, d) * covar_pop(d, y))
               / if(det >= 1e-9, det, NULL) AS activity_coef,
           (var_pop(a) * covar_pop(d, y) - covar_pop(a, d) * covar_pop(a, y))
               / if(det >= 1e-9, det, NULL) AS depth_coef,
           avg(y) - activity_coef * avg(a) - depth_coef * avg(d) AS intercept
    FROM minutes GROUP BY symbol HAVING count(*) >= 20)
SELECT symbol, n_minutes, intercept, activity_coef, depth_coef,
       sqrt(avg((y - intercept - activity_coef * a - depth_coef * d) ** 2)) AS rmse
FROM minutes JOIN fits USING (symbol) GROUP BY ALL
"""


def spread_activity_depth_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each symbol's spread on quoting activity and quoted depth."""
    return regression.fit_activity_depth(FEED_QUOTES.read(spark, folder))


def spread_forecast_next_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next-minute spreads on the test set and log the model and baseline errors."""
    forecasts = forecast.next_minute_forecasts(
        FEED_QUOTES.read(spark, folder), TEST_START
    )
    log.info(
        "spread forecast on the test days: %s", forecast.evaluate_forecasts(forecasts)
    )
    return forecasts


def spread_widening_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict widening probabilities on the test set and log the model and baseline metrics."""
    test_result = widening.predict_widenings(
        FEED_QUOTES.read(spark, folder), TEST_START.date()
    )
    log.info("widening classifier on the test days: %s", test_result.quality())
    return test_result.scored


def symbol_liquidity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into four liquidity clusters for peer comparison."""
    return clusters.cluster_by_liquidity(FEED_QUOTES.read(spark, folder))


def spread_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each stored point's regime as calm or stressed and log the fitted model."""
    sequences = regimes.build_hourly_sequences(read_latest_points(spark, folder))
    model = regimes.fit_regimes(sequences)
    log.info("spread regimes: %s", model)
    return regimes.label_regimes(sequences, model)


def quote_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's anomaly score relative to its symbol's typical quotes."""
    return anomalies.anomaly_scores(FEED_QUOTES.read(spark, folder))
