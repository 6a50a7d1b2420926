"""Predict the probability that a symbol's next quote has a wider spread.

A single logistic regression across all symbols compares the spread with the day's running mean and
with the previous quote. The features are discretized, so one aggregation reduces any number of
training quotes to a few thousand weighted rows, and the optimizer's iterations never rescan the
quotes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log1p, unix_date

from quotegauge.functions.clock import DAY, NANOS_PER_SECOND, nanos_to_utc_date
from quotegauge.functions.numbers import clamp, round_half_even
from quotegauge.functions.prices import spread_ticks
from quotegauge.models.linear import feature_vector, linear_score
from quotegauge.operators.ordering import Ordering, following, previous, total_before
from quotegauge.operators.quotes import filter_tradable
from quotegauge.session import truncate_lineage

_FEATURE_COLUMNS = ("excess", "move", "is_repeat", "is_locked")
_MAX_LOG_RATIO = 2.0
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4
_BASELINE_AUC = 0.5


@dataclass(frozen=True)
class WideningPredictions:
    """Scored test quotes and the base rate of widenings in the training set."""

    scored: DataFrame
    training_share: float

    def quality(self) -> dict[str, float | None]:
        """Return ROC AUC and MSE for the model and for a constant base-rate baseline."""
        label = col("widened").cast("double").alias("label")
        counts = truncate_lineage(self.scored.groupBy("probability", label).count())

        def weighted_mse(prediction: Column | float) -> Column:
            return F.sum((col("label") - prediction) ** 2 * col("count")) / F.sum(
                "count"
            )

        n_quotes, mse, baseline_mse = counts.agg(
            F.sum("count"),
            weighted_mse(col("probability")),
            weighted_mse(self.training_share),
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="count", numBins=0
        )
        return {
            "n_quotes": n_quotes or 0,
            "auc": evaluator.evaluate(counts) if n_quotes else None,
            "baseline_auc": _BASELINE_AUC,
            "mse": mse,
            "baseline_mse": baseline_mse,
        }


def _discretize_log_ratio(log_ratio: Column) -> Column:
    return round_half_even(clamp(log_ratio, _MAX_LOG_RATIO), 1)


def _build_labeled_examples(quotes: DataFrame) -> DataFrame:
    """Build a label and point-in-time features for each quote except a symbol's last of the day."""
    dated = quotes.withColumn("quote_date", nanos_to_utc_date("ts_ns"))
    ordering = Ordering.of(dated, ["symbol", "quote_date"], ["ts_ns", "quote_id"])
    ticks = col("ticks")
    log_ticks = log1p("ticks")
    annotated = ordering.annotate(
        filter_tradable(dated).withColumn("ticks", spread_ticks()),
        n_before=total_before(lit(1)),
        sum_before=total_before(log_ticks),
        before=previous(ticks),
        after=following(ticks),
    )
    running_mean = (col("sum_before") + log_ticks) / (col("n_before") + 1)
    return annotated.filter(col("after").isNotNull()).select(
        "quote_id",
        "symbol",
        (col("after") > ticks).alias("widened"),
        _discretize_log_ratio(log_ticks - running_mean).alias("excess"),
        _discretize_log_ratio(log_ticks - log1p(coalesce("before", ticks))).alias(
            "move"
        ),
        ticks.eqNullSafe(col("before")).alias("is_repeat"),
        (ticks == 0).alias("is_locked"),
    )


def _build_feature_exprs() -> list[Column]:
    return [
        *(col(name).cast("double") for name in _FEATURE_COLUMNS),
        F.abs("excess"),
        F.abs("move"),
    ]


@dataclass(frozen=True)
class WideningModel:
    """A fitted model. Without coefficients, it always predicts the training base rate ``share``."""

    share: float
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0

    def score(self, quotes: DataFrame) -> DataFrame:
        """Return the label and predicted probability for each quote with a same-day successor."""
        probability = lit(self.share)
        if self.coefficients:
            log_odds = linear_score(
                _build_feature_exprs(), self.coefficients, self.intercept
            )
            probability = 1 / (1 + exp(-log_odds))
        scored = _build_labeled_examples(quotes).withColumn("probability", probability)
        return scored.select("quote_id", "symbol", "widened", "probability")


def fit_widening(quotes: DataFrame) -> WideningModel:
    """Train on all of ``quotes``. Returns a constant model unless both classes are present."""
    label = col("widened").cast("double").alias("label")
    counts = truncate_lineage(
        _build_labeled_examples(quotes).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    base_rate = counts.agg(F.sum(col("label") * col("count")) / F.sum("count")).first()[
        0
    ]
    if base_rate is None:
        return WideningModel(0.5)
    if base_rate in (0, 1):
        return WideningModel(base_rate)
    estimator = LogisticRegression(
        weightCol="count", regParam=_L2_PENALTY, tol=_TOLERANCE
    )
    model = estimator.fit(
        counts.select(feature_vector(_build_feature_exprs()), "label", "count")
    )
    return WideningModel(base_rate, tuple(model.coefficients), model.intercept)


def predict_widenings(quotes: DataFrame, train_before: date) -> WideningPredictions:
    """Train on the UTC dates before ``train_before`` and score the quotes from that date on."""
    cutoff_ns = unix_date(lit(train_before)) * (DAY * NANOS_PER_SECOND)
    model = fit_widening(quotes.filter(col("ts_ns") < cutoff_ns))
    scored = model.score(quotes.filter(col("ts_ns") >= cutoff_ns))
    return WideningPredictions(truncate_lineage(scored), model.share)
