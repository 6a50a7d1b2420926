"""Forecast each symbol's spread level one minute ahead.

A single ridge regression across all symbols predicts the change in level from the level's deviation
from the symbol's rolling and expanding means, plus a market-wide factor. No feature identifies a
symbol, so the model also applies to unseen symbols.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt

from quotegauge.functions.clock import MICROS_PER_SECOND, MINUTE, as_utc, period_start
from quotegauge.models.levels import minute_levels
from quotegauge.models.linear import feature_vector, linear_score
from quotegauge.operators.chunks import chunk_window, assign_chunks, is_primary_row
from quotegauge.operators.ordering import Ordering, total_before
from quotegauge.session import truncate_lineage

_RECENT_MINUTES = {"short_mean": 3, "long_mean": 15}
_RIDGE_PENALTY = 1e-4


def _build_history_features(quotes: DataFrame) -> DataFrame:
    """Build point-in-time features per symbol and minute, labeled with the next minute's level."""
    levels = truncate_lineage(minute_levels(quotes, count("*").alias("n_quotes")))
    running_totals = Ordering.of(levels, ["symbol"], ["minute"]).annotate(
        levels, n_before=total_before(lit(1)), sum_before=total_before("level")
    )
    window = chunk_window(["symbol"])
    minute_micros = MINUTE * MICROS_PER_SECOND
    derived_cols = {
        "usual": (col("sum_before") + col("level")) / (col("n_before") + 1),
        "next_level": F.max("level").over(
            window.rangeBetween(minute_micros, minute_micros)
        ),
    }
    for name, n_minutes in _RECENT_MINUTES.items():
        derived_cols[name] = avg("level").over(
            window.rangeBetween(1 - n_minutes * minute_micros, 0)
        )
    timestamped = running_totals.withColumn("time", period_start("minute", MINUTE))
    chunks = assign_chunks(
        timestamped, max(_RECENT_MINUTES.values()) * MINUTE, MINUTE, "time"
    )
    windowed = chunks.withColumns(derived_cols).filter(is_primary_row())
    features = truncate_lineage(windowed.select(*levels.columns, *derived_cols))
    market = features.groupBy("minute").agg(
        avg(col("level") - col("usual")).alias("market")
    )
    return features.filter(col("next_level").isNotNull()).join(market, "minute")


def _regression_terms() -> list[Column]:
    deviations = [col(name) - col("level") for name in ("usual", *_RECENT_MINUTES)]
    # A level estimated from few quotes is mostly noise, so its mean reversion is stronger.
    noise = 1 / sqrt("n_quotes")
    return [
        term * scale for term in (*deviations, col("market")) for scale in (1, noise)
    ]


def next_minute_forecasts(quotes: DataFrame, train_before: datetime) -> DataFrame:
    """Train on the minutes before ``train_before`` and forecast the minutes from then on.

    A minute is forecast only if both it and the previous minute have a level, and only from earlier
    quotes. Without training data, the forecast falls back to the previous level.
    """
    examples = truncate_lineage(_build_history_features(quotes))
    target_start = period_start(col("minute") + 1, MINUTE)
    target_end = period_start(col("minute") + 2, MINUTE)
    training = examples.filter(target_end <= as_utc(train_before)).select(
        feature_vector(_regression_terms()),
        (col("next_level") - col("level")).alias("label"),
    )
    predicted_change = lit(0.0)
    if not training.isEmpty():
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
        predicted_change = linear_score(
            _regression_terms(), model.coefficients, model.intercept
        )
    return examples.filter(target_start >= as_utc(train_before)).select(
        "symbol",
        target_start.alias("minute_start"),
        col("level").alias("previous_level"),
        col("next_level").alias("actual_level"),
        (col("level") + predicted_change).alias("predicted_level"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the forecast count, the MSE, and the MSE of a previous-level baseline."""
    actual = col("actual_level")
    metrics = forecasts.agg(
        count("*").alias("n_forecasts"),
        avg((col("predicted_level") - actual) ** 2).alias("mse"),
        avg((col("previous_level") - actual) ** 2).alias("baseline_mse"),
    )
    return metrics.first().asDict()
