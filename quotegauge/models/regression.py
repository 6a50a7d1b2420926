"""Regress each symbol's spread on quoting activity and quoted depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, log, sqrt, var_pop, when

from quotegauge.functions import prices
from quotegauge.models.levels import minute_levels
from quotegauge.session import truncate_lineage

# Below this determinant, activity and depth are too close to constant or collinear to fit.
_SINGULARITY_TOLERANCE = 1e-9


def fit_activity_depth(quotes: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Fit a per-symbol OLS regression of the minute level on log quote count and log depth.

    The normal equations have two unknowns, so a single covariance aggregation fits all symbols.
    RMSE is then computed from the residuals, which is numerically stable for near-perfect fits.
    """
    minutes = truncate_lineage(
        minute_levels(
            quotes.filter(prices.has_sizes()),
            log(count("*")).alias("activity"),
            avg(log(prices.depth())).alias("depth"),
        )
    )
    var_a = var_pop("activity")
    var_d = var_pop("depth")
    cov_ad = covar_pop("activity", "depth")
    cov_al = covar_pop("activity", "level")
    cov_dl = covar_pop("depth", "level")
    determinant = when(
        var_a * var_d - cov_ad * cov_ad >= _SINGULARITY_TOLERANCE,
        var_a * var_d - cov_ad * cov_ad,
    )
    activity_coef = (var_d * cov_al - cov_ad * cov_dl) / determinant
    depth_coef = (var_a * cov_dl - cov_ad * cov_al) / determinant
    intercept = (
        avg("level") - activity_coef * avg("activity") - depth_coef * avg("depth")
    )
    coefficients = minutes.groupBy("symbol").agg(
        count("*").alias("n_minutes"),
        intercept.alias("intercept"),
        activity_coef.alias("activity_coef"),
        depth_coef.alias("depth_coef"),
    )
    prediction = (
        col("intercept")
        + col("activity_coef") * col("activity")
        + col("depth_coef") * col("depth")
    )
    return (
        minutes.join(coefficients.filter(col("n_minutes") >= min_minutes), "symbol")
        .groupBy(*coefficients.columns)
        .agg(sqrt(avg((col("level") - prediction) ** 2)).alias("rmse"))
    )
