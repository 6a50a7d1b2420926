"""Connected components of a large graph with 64-bit node IDs, using spanning forest contraction.

In each iteration, bounded-size tasks contract their partition of the edges into stars, and every
node merges into its lowest-ranked star centre. Ranks are randomised on each iteration, so even a
path graph shrinks by a constant fraction. Cost is proportional to the number of remaining edges,
and isolated nodes are never processed.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from quotegauge.llm.frames import salted_left_join
from quotegauge.session import MAX_TASK_GROUP_ROWS, truncate_lineage


def find_component_roots(edges: np.ndarray) -> np.ndarray:
    """Given a (2, n) edge array, return two rows: each node and its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])


def _contract_partitions(edges: DataFrame, iteration: int) -> DataFrame:
    """Contract each partition's components into stars, as (node, centre, centre rank) rows."""
    # Multiplying by an odd number is an invertible permutation of the 64-bit integers.
    multiplier = pow(0x9E3779B97F4A7C15, iteration + 1, 2**64)
    to_rank = np.uint64(multiplier)
    from_rank = np.uint64(pow(multiplier, -1, 2**64))

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [np.zeros((2, 0), np.int64), *(batch.columns for batch in batches)]
        )
        ranks = find_component_roots(endpoints.view(np.uint64) * to_rank)
        node, centre = (ranks * from_rank).view(np.int64)
        yield pa.record_batch(
            {"node": node, "centre": centre, "rank": ranks[1].astype(float)}
        )

    return truncate_lineage(
        edges.mapInArrow(contract, "node long, centre long, rank double")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, salt_by: str
) -> DataFrame:
    joined = salted_left_join(
        df, mapping.toDF(column, "merged"), column, salt_by=salt_by
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (a, b) with the ID of its connected ``component``."""
    mappings = []
    for iteration in count():
        edges = truncate_lineage(edges.filter(col("a") != col("b")))
        n_partitions = math.ceil(
            max(edges.count(), 1) / MAX_TASK_GROUP_ROWS.of(edges.sparkSession)
        )
        stars = _contract_partitions(edges.repartition(n_partitions), iteration)
        if n_partitions == 1:
            break
        mapping = truncate_lineage(
            stars.groupBy("node").agg(min_by("centre", "rank").alias("centre"))
        )
        mappings.append(mapping)
        merged = _relabel_nodes(
            _relabel_nodes(stars, "centre", mapping, "node"), "node", mapping, "centre"
        )
        edges = merged.select(
            col("node").alias("a"), col("centre").alias("b")
        ).distinct()

    labels = stars.drop("rank")
    for mapping in reversed(mappings):
        labels = truncate_lineage(_relabel_nodes(mapping, "centre", labels, "node"))
    return labels.toDF("node", "component")
