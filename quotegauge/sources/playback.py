"""Replay a recorded table through a streaming job in batches, in arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from quotegauge.functions.numbers import as_column
from quotegauge.sources.file_streams import stream_files

_QUANTILE_ACCURACY = 100


def split_into_batches(
    df: DataFrame, order_col: Column | str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` consecutive, similarly sized ranges of ``order_col``.

    Each row is in exactly one batch. Ties stay together, and nulls go in the first batch.
    """
    if num_batches < 2:
        return [df]
    order_col = as_column(order_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    # Collect via Arrow so timestamps stay timezone-aware and sort correctly when DST ends.
    [quantiles] = (
        df.agg(percentile_approx(order_col, probabilities, _QUANTILE_ACCURACY))
        .toArrow()[0]
        .to_pylist()
    )
    boundaries = sorted(set(quantiles or ()))
    if not boundaries:
        return [df]
    first_batch = df.filter(order_col.isNull() | (order_col <= boundaries[0]))
    middle_batches = [
        df.filter((order_col > low) & (order_col <= high))
        for low, high in pairwise(boundaries)
    ]
    return [first_batch, *middle_batches, df.filter(order_col > boundaries[-1])]


def replay_batches(
    batches: list[DataFrame],
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each batch to ``input_dir`` and run the query from ``start_query`` to completion.

    A batch's files are unordered, so they are written while the query is stopped and processed
    as a single micro-batch. The query resumes from its checkpoint each time.
    """
    for batch in batches:
        batch.write.mode("append").parquet(input_dir)
        start_query(
            stream_files(batch.sparkSession, input_dir, batch.schema)
        ).awaitTermination()
