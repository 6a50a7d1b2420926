"""Shared vector search helpers: input validation, bounded search tiles and top-k ranking."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from quotegauge.session import get_shuffle_partitions

Hits = tuple[int, np.ndarray, np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row per id, dropping null ids and null or non-finite vectors.

    If an id has several valid vectors, the first in sort order is kept.
    """

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    return (
        df.filter(col("vec_id").isNotNull() & forall("embedding", is_finite))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def get_vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    n_rows, max_dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return n_rows, max_dim or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_dim: int) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded to at least ``min_dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def search_tiles(
    entries: DataFrame,
    queries: DataFrame,
    n_blocks: int,
    search: Callable[[pa.Table, pa.Table], Iterable[Hits]],
    score_type: str,
) -> DataFrame:
    """Search each ``shard`` with each block of its queries and return (query_id, vec_id, score).

    Both inputs need ``shard`` and ``vec_id`` columns. ``search`` receives one shard's entries and
    one block of its queries, and yields each query id with the ids and scores of its top matches.
    """
    arrow_type = {"long": pa.int64(), "double": pa.float64()}[score_type]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_type}
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        query_ids, vec_ids, scores = zip(*search(shard, block))
        repeated = np.repeat(query_ids, [len(hit_ids) for hit_ids in vec_ids])
        return pa.table(
            [repeated, np.concatenate(vec_ids), np.concatenate(scores)], schema=schema
        )

    def group_by_tile(df: DataFrame, block: Column):
        # Pin the partition count, because tiles are compute-heavy relative to their size in bytes.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        keyed = df.toDF(*df.columns).withColumn("block", block)
        return keyed.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    query_block = pmod(F.hash("vec_id"), lit(n_blocks))
    tiles = group_by_tile(entries, all_blocks).cogroup(
        group_by_tile(queries, query_block)
    )
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_hits(hits: DataFrame, k: int, order: Column) -> DataFrame:
    """Return the top ``k`` (query_id, rank, vec_id, score) per query; ties go to the smaller id."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def partition_count(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for ``n_rows``, with a minimum of one."""
    return max(1, math.ceil(n_rows / rows_per_partition))
