"""Feature assembly and scoring helpers for MLlib linear models."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, lit


def feature_vector(terms: Sequence[Column]) -> Column:
    """Assemble ``terms`` into the ``features`` vector column that MLlib estimators expect."""
    return array_to_vector(array(*terms)).alias("features")


def linear_score(
    terms: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Return the linear predictor as a column expression, to avoid building a vector per row."""
    weighted_terms = [
        term * float(coefficient) for term, coefficient in zip(terms, coefficients)
    ]
    return reduce(operator.add, weighted_terms, lit(float(intercept)))
