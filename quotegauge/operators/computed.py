"""Evaluate expensive expressions once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns behind an optimization barrier so downstream steps don't recompute them.

    Catalyst's predicate pushdown inlines a plain projection's expressions into the filter, which
    would parse a payload several times. It does not inline the output of a generator.
    """
    generator = inline_outer(array(struct(*columns.values())))
    return df.select("*", generator.alias(*columns))
