"""Parallelize time-bounded window frames over long series.

A series with at most one row per second is partitioned into time chunks. Rows near a boundary are
replicated into the adjacent chunk, so every frame is complete and no task holds a whole series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence, unix_micros

from quotegauge.functions.clock import HOUR, MICROS_PER_SECOND
from quotegauge.functions.numbers import floor_div

CHUNK_COL = "_chunk"
MICROS_COL = "_micros"
_IS_PRIMARY_COL = "_is_own"

# Minimum ratio of chunk length to overlap margin, which caps the fraction of replicated rows.
_MIN_MARGINS_PER_CHUNK = 12


def assign_chunks(
    df: DataFrame,
    back_seconds: int = 0,
    ahead_seconds: int = 0,
    time: str = "point_time",
) -> DataFrame:
    """Assign rows to chunks with ``back_seconds`` of lookback and ``ahead_seconds`` of lookahead.

    The chunk length is a multiple of the overlap margin, so margin-sized periods are never split.
    """
    margin = max(back_seconds, ahead_seconds)
    chunk_micros = (
        max(HOUR // margin, _MIN_MARGINS_PER_CHUNK) * margin * MICROS_PER_SECOND
    )
    first_chunk = floor_div(
        col(MICROS_COL) - ahead_seconds * MICROS_PER_SECOND, chunk_micros
    )
    last_chunk = floor_div(
        col(MICROS_COL) + back_seconds * MICROS_PER_SECOND, chunk_micros
    )
    return (
        df.withColumn(MICROS_COL, unix_micros(time))
        .withColumn(CHUNK_COL, explode(sequence(first_chunk, last_chunk)))
        .withColumn(
            _IS_PRIMARY_COL, col(CHUNK_COL) == floor_div(MICROS_COL, chunk_micros)
        )
    )


def chunk_window(keys: Sequence[str] = ("measurement",)) -> WindowSpec:
    """Return a time-ordered window per ``keys`` and chunk. Range frames are in microseconds."""
    return Window.partitionBy(*keys, CHUNK_COL).orderBy(MICROS_COL)


def is_primary_row() -> Column:
    """Return a filter that drops replicated overlap rows. Apply it after computing the frames."""
    return col(_IS_PRIMARY_COL)
