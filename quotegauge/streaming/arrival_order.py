"""Validate arrival order so that order-dependent jobs fail before producing incorrect results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class OutOfOrderError(ValueError):
    """A batch contains quotes that have no arrival time or belong in an earlier batch."""


def validate_arrival_order(
    quotes: DataFrame, arrival_key: Column, lower_bounds: DataFrame
) -> None:
    """Raise unless each quote's ``arrival_key`` is at or after its symbol's lower bound.

    ``arrival_key`` and the ``floor`` column of ``lower_bounds`` are both structs whose first field
    is ``received_at``.
    """
    first_arrivals = quotes.groupBy("symbol").agg(F.min(arrival_key).alias("first"))
    is_invalid = col("first.received_at").isNull() | (col("first") < col("floor"))
    violations = first_arrivals.join(lower_bounds, "symbol", "left").filter(is_invalid)
    for symbol, received_at in violations.selectExpr(
        "symbol", "string(first.received_at)"
    ).take(1):
        if received_at is None:
            raise OutOfOrderError(
                f"a quote of {symbol!r} has no received_at, which this job needs"
            )
        raise OutOfOrderError(
            f"a quote of {symbol!r} that arrived at {received_at} came after later ones; "
            "start the job on a new store and progress folder to read all files in order"
        )
