"""Audit a store's write log and reconcile stored points against expected points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from quotegauge.functions.clock import utc_date
from quotegauge.operators.ordering import Ordering, previous, total_before
from quotegauge.schemas import METRICS, POINT_KEY, SPREAD_METRICS
from quotegauge.session import truncate_lineage

_RECONCILIATION_STATUSES = (
    "agreeing",
    "differing",
    "undercounted",
    "overcounted",
    "missing",
    "unexpected",
)
# Means of the same quotes can differ by this much due to floating-point summation order.
_TOLERANCE = 1e-9


def audit_revisions(writes: DataFrame) -> DataFrame:
    """Count replays, no-op rewrites, revisions and sample size decreases per measurement and day.

    A decrease in ``sample_size`` indicates that a writer lost its state.
    """
    versions = truncate_lineage(
        writes.groupBy(*POINT_KEY, "batch_id", *METRICS).agg(
            count("*").alias("n_writes")
        )
    )
    metrics_struct = struct(*METRICS)
    annotated = Ordering.of(writes, POINT_KEY, ["batch_id"]).annotate(
        versions, n_older=total_before(lit(1)), older=previous(metrics_struct)
    )
    return annotated.groupBy(
        "measurement", utc_date("point_time").alias("point_date")
    ).agg(
        F.sum("n_writes").alias("n_writes"),
        count_if(col("n_older") == 0).alias("n_points"),
        F.sum(col("n_writes") - 1).alias("n_replays"),
        count_if(metrics_struct == col("older")).alias("n_unchanged"),
        count_if(metrics_struct != col("older")).alias("n_revised"),
        count_if(col("sample_size") < col("older.sample_size")).alias("n_shrunk"),
        (F.max("n_older") + 1).alias("max_versions"),
    )


def reconcile_points(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile stored points against those computed from the quotes, per measurement and day.

    An expected point is ``missing`` if not stored, ``undercounted`` or ``overcounted`` on a
    ``sample_size`` mismatch, ``differing`` on a spread mismatch, and otherwise ``agreeing``.
    A stored point without quotes is ``unexpected``. Days with no expected points are omitted
    because there are no quotes to validate them against.
    """
    expected_metrics = col("want")
    stored_metrics = col("have")

    def is_mismatch(metric: str) -> Column:
        is_close = coalesce(
            F.abs(expected_metrics[metric] - stored_metrics[metric]) <= _TOLERANCE,
            lit(False),
        )
        return ~(expected_metrics[metric].eqNullSafe(stored_metrics[metric]) | is_close)

    status = (
        when(expected_metrics.isNull(), "unexpected")
        .when(stored_metrics.isNull(), "missing")
        .when(
            stored_metrics["sample_size"] < expected_metrics["sample_size"],
            "undercounted",
        )
        .when(
            stored_metrics["sample_size"] > expected_metrics["sample_size"],
            "overcounted",
        )
        .when(greatest(*map(is_mismatch, SPREAD_METRICS)), "differing")
        .otherwise("agreeing")
    )
    daily_counts = (
        expected.select(*POINT_KEY, struct(*METRICS).alias("want"))
        .join(
            stored.select(*POINT_KEY, struct(*METRICS).alias("have")),
            list(POINT_KEY),
            "full",
        )
        .withColumn("verdict", status)
        .groupBy("measurement", utc_date("point_time").alias("point_date"))
        .agg(
            count(expected_metrics).alias("n_expected"),
            *[
                count_if(col("verdict") == name).alias(f"n_{name}")
                for name in _RECONCILIATION_STATUSES
            ],
        )
    )
    return daily_counts.filter(col("n_expected") > 0)
