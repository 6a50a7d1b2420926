"""Helpers for running Python code over texts in bounded chunks inside Spark tasks."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotegauge.llm.arrays import chunk_slices
from quotegauge.llm.frames import columns_except

T = TypeVar("T")

CHUNK_BYTES = 4 * 2**20
_WORD_END = re.compile(r"\w\w(?=\s)")


class WorkerLocal(Generic[T]):
    """A model or cache that is built lazily once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def with_python_columns(
    df: DataFrame, output_schema: str, func: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in the DDL string ``output_schema``, replacing any with the same name.

    ``func`` takes one Arrow array per input (by default, just the sanitised text) and returns one
    sequence of values per output column. Each call receives about ``CHUNK_BYTES`` of the first
    input, or a single larger row. The first input must not contain nulls.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_schema(schema))

    def to_struct_array(results: Sequence) -> pa.Array:
        columns = [
            pa.array(result, field.type) for result, field in zip(results, fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(arrays[0].type)
            else pc.binary_length
        )
        chunks = chunk_slices(length_fn(arrays[0]).to_numpy(), CHUNK_BYTES)
        results = [
            to_struct_array(func(*[array[chunk] for array in arrays]))
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    udf_result = arrow_udf(apply_in_chunks, schema)(*(inputs or [sanitised_text()]))
    # The ``inline`` generator blocks filter pushdown, which would evaluate the UDF a second time.
    return df.select(*columns_except(df, schema.names), inline(F.array(udf_result)))


def chunk_text(text: str, size: int) -> Iterator[str]:
    """Split the text into consecutive chunks of about ``size`` characters at word boundaries."""
    start = 0
    while boundary := _WORD_END.search(text, start + size):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def text_blocks(
    texts: Iterable[str], size: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield blocks of about ``size`` characters as (source text indices, text chunks)."""
    text_indices, chunks, n_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for chunk in chunk_text(text, size):
            text_indices.append(text_index)
            chunks.append(chunk)
            n_chars += len(chunk) + 1
            if n_chars >= size:
                yield text_indices, chunks
                text_indices, chunks, n_chars = [], [], 0
    if chunks:
        yield text_indices, chunks
