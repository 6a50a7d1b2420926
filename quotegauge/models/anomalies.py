"""Score each quote by its deviation from its symbol's typical quotes.

Six features are computed on log scales. A symbol's profile holds each feature's median and its
distances to the 5th and 95th percentiles, which are robust to anomalies. A quote's score is the
Euclidean norm of its robust z-scores, with separate scales below and above the median.

Every symbol has a profile, regardless of quote count. The market-wide profile acts as a prior with
the weight of one quote, so it dominates for a single-quote symbol and fades as the count grows.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from quotegauge.functions.clock import micros_between, nanos_to_timestamp
from quotegauge.functions.prices import is_tradable, mid_price, spread_level
from quotegauge.operators.lookup import lookup_join
from quotegauge.operators.ordering import build_event_ordering, previous
from quotegauge.session import truncate_lineage

ANOMALY_FEATURES = ("spread", "price_move", "bid_size", "ask_size", "pause", "delay")

# The z-score used when a feature can't be computed from an invalid quote, e.g. a crossed price.
INVALID_VALUE_DEVIATION = 10.0

_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
_SDS_TO_QUARTILE = 0.674
_SDS_TO_95TH_PERCENTILE = 1.645
# In small samples a tail percentile can be the anomaly itself, so cap it using the quartile.
_MAX_TAIL_RATIO = 3
_PROFILE_STATS = ("median", "below", "above")
_MIN_SD = 0.25
_PERCENTILE_ACCURACY = 1_000
_BPS = 10_000


def _extract_features(quotes: DataFrame) -> DataFrame:
    is_orderable = col("symbol").isNotNull() & col("ts_ns").isNotNull()
    enriched = quotes.withColumns(
        {
            "time": nanos_to_timestamp("ts_ns"),
            "log_mid": when(is_tradable(), log(mid_price())),
        }
    )
    valid_quote = when(
        is_orderable & col("log_mid").isNotNull(), struct("time", "log_mid")
    )
    lagged = build_event_ordering(quotes).annotate(
        enriched, before=previous(valid_quote)
    )
    features = {
        "spread": when(is_tradable(), spread_level()),
        "price_move": log1p(_BPS * F.abs(col("log_mid") - col("before.log_mid"))),
        "bid_size": log("bid_size"),
        "ask_size": log("ask_size"),
        "pause": log1p(micros_between("before.time", "time") / 1_000),
        "delay": asinh(micros_between("time", "received_at") / 1_000),
    }
    return lagged.withColumns(features).select(
        "quote_id", "symbol", "ts_ns", *ANOMALY_FEATURES
    )


def _profile_aggregates() -> list[Column]:
    """Build aggregates for each feature's median and lower and upper robust standard deviations."""

    def robust_sd(quartile_distance: Column, tail_distance: Column) -> Column:
        quartile_sd = greatest(quartile_distance / _SDS_TO_QUARTILE, lit(_MIN_SD))
        tail_sd = greatest(tail_distance / _SDS_TO_95TH_PERCENTILE, lit(_MIN_SD))
        return least(tail_sd, _MAX_TAIL_RATIO * quartile_sd)

    aggregates = []
    for name in ANOMALY_FEATURES:
        percentiles = percentile_approx(name, _QUANTILES, _PERCENTILE_ACCURACY)
        p05, p25, median, p75, p95 = (percentiles[i] for i in range(len(_QUANTILES)))
        aggregates += [
            median.alias(f"{name}_median"),
            robust_sd(median - p25, median - p05).alias(f"{name}_below"),
            robust_sd(p75 - median, p95 - median).alias(f"{name}_above"),
        ]
    return aggregates


def _with_profiles(features: DataFrame) -> DataFrame:
    """Join each quote to its symbol's profile, shrunk toward or defaulting to the market's."""
    market = features.agg(*_profile_aggregates()).first()
    counts = [count(name).alias(f"{name}_count") for name in ANOMALY_FEATURES]
    with_symbol = features.filter(col("symbol").isNotNull())
    profiles = truncate_lineage(
        with_symbol.groupBy("symbol").agg(*_profile_aggregates(), *counts)
    )
    smoothed = {}
    for name, stat in product(ANOMALY_FEATURES, _PROFILE_STATS):
        column = f"{name}_{stat}"
        n_quotes = col(f"{name}_count")
        prior = lit(market[column]).cast("double")
        smoothed[column] = coalesce(
            (n_quotes * col(column) + prior) / (n_quotes + 1), prior
        )
    return lookup_join(
        features, profiles, "symbol", "left", salt_by="quote_id"
    ).withColumns(smoothed)


def _robust_z_score(name: str) -> Column:
    offset = col(name) - col(f"{name}_median")
    z_score = greatest(-offset / col(f"{name}_below"), offset / col(f"{name}_above"))
    # A symbol's first quote has no price move or pause, so don't penalise those nulls.
    null_score = 0.0 if name in ("price_move", "pause") else INVALID_VALUE_DEVIATION
    return when(col(name).isNull(), null_score).otherwise(z_score)


def anomaly_scores(quotes: DataFrame, review_above: float = 6) -> DataFrame:
    """Return each quote's ``anomaly_score``, top contributing feature and review flag."""
    profiled = _with_profiles(truncate_lineage(_extract_features(quotes)))
    z_scores = profiled.withColumns(
        {name: _robust_z_score(name) for name in ANOMALY_FEATURES}
    )
    score = sqrt(sum(col(name) * col(name) for name in ANOMALY_FEATURES))
    top_index = array_position(
        array(*ANOMALY_FEATURES), greatest(*ANOMALY_FEATURES)
    ).cast("int")
    return z_scores.select(
        "quote_id",
        "symbol",
        "ts_ns",
        score.alias("anomaly_score"),
        element_at(lit(list(ANOMALY_FEATURES)), top_index).alias("main_trait"),
        (score > review_above).alias("needs_review"),
    )
