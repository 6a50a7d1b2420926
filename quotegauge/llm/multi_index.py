"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised with its own codebook, and the centroid pair identifies its cell.
A query probes cells in order of summed distance until it has enough candidates, which are then
reranked by exact distance. Cells are partitioned into evenly sized shards, with large cells
spanning several, and each query is routed only to the shards that contain its cells.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, exists, lit

from quotegauge.llm.arrays import change_mask, concat_ranges
from quotegauge.llm.frames import uniform_hash
from quotegauge.llm.tasks import WorkerLocal, with_python_columns
from quotegauge.llm.vectors import (
    Hits,
    as_matrix,
    top_k_hits,
    partition_count,
    search_tiles,
    get_vector_shape,
    filter_valid_vectors,
)
from quotegauge.session import truncate_lineage

_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 2_048
_ROUNDING_TOLERANCE = 1e-12


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, partition_count(len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _train_codebook(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with k-means. Their quality affects search cost, not what can be found."""
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unique_points, centroids)
        sums = np.stack(
            [np.bincount(assignments, column) for column in unique_points.T], axis=1
        )
        non_empty = np.unique(assignments)
        centroids[non_empty] = (
            sums[non_empty] / np.bincount(assignments)[non_empty, None]
        )
    return centroids


def ascending_pairs(
    first: Sequence[float], second: Sequence[float]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of two ascending sequences by ascending sum (multi-sequence algorithm)."""
    heap = [(first[0] + second[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield i, j
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))


@dataclass(frozen=True)
class _Quantiser:
    """Product quantiser with one codebook for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "_Quantiser":
        points = sample if len(sample) else np.zeros((1, sample.shape[1]))
        return cls(
            *(_train_codebook(half, size) for half in np.array_split(points, 2, axis=1))
        )

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self._halves(vectors)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the query to that half's centroids."""
        halves = zip(self._halves(query[None]), (self.first, self.second))
        return [_squared_distances(half, centroids)[0] for half, centroids in halves]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield every cell id in order of increasing distance from the query."""
        row_dists, column_dists = self.distances(query)
        rows = row_dists.argsort().tolist()
        columns = column_dists.argsort().tolist()
        for i, j in ascending_pairs(
            row_dists[rows].tolist(), column_dists[columns].tolist()
        ):
            yield rows[i] * len(columns) + columns[j]

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(vectors[:, : self.width], 2, axis=1)


class _ShardRouter:
    """Routes entries and queries to shards, which are fixed-size ranges of cell-ordered entries."""

    def __init__(self, quantiser: _Quantiser, cell_sizes: np.ndarray, shard_rows: int):
        self._quantiser = quantiser
        self._sizes = cell_sizes
        self._shard_rows = shard_rows
        self._starts = np.cumsum(cell_sizes) - cell_sizes
        self._size_of = cell_sizes.tolist()

    def shards(self, cells: np.ndarray, uniform_hashes: np.ndarray) -> np.ndarray:
        offsets = (uniform_hashes * self._sizes[cells]).astype(np.int64)
        return (self._starts[cells] + offsets) // self._shard_rows

    def visits(self, query: np.ndarray, budget: int) -> list[tuple[int, np.ndarray]]:
        """Return the nearest cells that together cover ``budget`` entries, grouped by shard."""
        visited = []
        for cell in self._quantiser.traverse(query):
            if size := self._size_of[cell]:
                visited.append(cell)
                if (budget := budget - size) <= 0:
                    break
        cells = np.sort(np.array(visited, np.int32))
        first = self._starts[cells] // self._shard_rows
        counts = (
            (self._starts[cells] + self._sizes[cells] - 1) // self._shard_rows
            - first
            + 1
        )
        shards = concat_ranges(first, counts)
        splits = np.flatnonzero(change_mask(shards))
        return list(
            zip(shards[splits].tolist(), np.split(np.repeat(cells, counts), splits[1:]))
        )

    def depths(self, query: np.ndarray, cells: Sequence[int]) -> list[int]:
        """Return the minimum budget the query needs to probe each of the given cells."""
        cell_dists = np.add.outer(*self._quantiser.distances(query)).ravel()
        return [self._sizes[cell_dists < cell_dists[cell]].sum() + 1 for cell in cells]


def _rerank(width: int, k: int, shard: pa.Table, probes: pa.Table) -> Iterator[Hits]:
    """Yield each probe's ``k`` nearest entries among its ``cells`` in this shard."""
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    cell_ids = shard["cell"].to_numpy()
    vectors = as_matrix(shard["embedding"], width)
    sq_norms = (vectors**2).sum(axis=1)
    queries = as_matrix(probes["embedding"], width)
    for query_id, query, cells in zip(
        probes["vec_id"].to_pylist(), queries, probes["cells"]
    ):
        starts, ends = (
            np.searchsorted(cell_ids, cells.values, side) for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            # The matrix product is fast but has rounding error, so only prune clearly distant rows.
            approx = sq_norms[rows] - 2 * (vectors.take(rows, axis=0) @ query)
            error = _ROUNDING_TOLERANCE * (sq_norms[rows] + query @ query)
            rows = rows[approx - error <= np.partition(approx + error, k - 1)[k - 1]]
        distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[rows], distances))[:k]
        yield query_id, ids[rows[top_k]], distances[top_k]


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        df.where(exists("embedding", lambda component: component != 0))
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, n_rows: int, salt: str
) -> DataFrame:
    return vectors.where(uniform_hash(lit(salt), "vec_id") * n_rows < sample_size)


@dataclass(frozen=True)
class MultiIndex:
    """Index of materialized ``entries`` (vec_id, embedding, cell), scanning ``budget`` per query.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are dropped from both entries and queries. Rows are deduplicated by id, short vectors
    are zero-padded, and other columns are ignored.
    """

    entries: DataFrame
    n_entries: int
    width: int
    router: WorkerLocal[_ShardRouter]
    budget: int
    block_queries: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 32_768,
        max_centroids: int = 1_024,
        shard_rows: int = 16_384,
        block_queries: int = 2_048,
    ) -> "MultiIndex":
        """Index every vector, with codebooks fitted on about ``sample_size`` of them.

        The cell size table sent to every task has at most ``max_centroids`` squared values.
        Each task holds about ``shard_rows`` entries and ``block_queries`` queries at a time. The
        new index searches exhaustively; use :meth:`tuned` to reduce the budget.
        """
        spark = vectors.sparkSession
        points = truncate_lineage(_nonzero_vectors(vectors))
        n_rows, width = get_vector_shape(points)
        width = max(width, 2)
        sample = _sample_vectors(points, sample_size, n_rows, "codebooks").toArrow()[
            "embedding"
        ]
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, max_centroids)
        quantiser = _Quantiser.fit(as_matrix(sample, width), n_centroids)

        def assign_cells(embeddings: pa.Array) -> list:
            return [quantiser.cells(as_matrix(embeddings, width))]

        entries = truncate_lineage(
            with_python_columns(points, "cell int", assign_cells, col("embedding"))
        )
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(n_centroids**2, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        router = WorkerLocal(
            spark, lambda: _ShardRouter(quantiser, cell_sizes, shard_rows)
        )
        return cls(entries, n_rows, width, router, n_rows, block_queries)

    def tuned(
        self, k: int = 10, recall: float = 0.98, n_trials: int = 200
    ) -> "MultiIndex":
        """Return a copy of the index with the smallest budget that achieves ``recall`` at ``k``.

        Recall is measured against exhaustive search, using about ``n_trials`` entries as queries.
        """
        sample = _sample_vectors(self.entries, n_trials, self.n_entries, "trials")
        ground_truth = replace(self, budget=self.n_entries).search(sample, k)
        matches = self.entries.join(
            broadcast(ground_truth.select("query_id", "vec_id")), "vec_id"
        )
        true_cells = matches.select("query_id", "cell").toArrow().to_pandas()
        queries = sample.toArrow()
        vectors = as_matrix(queries["embedding"], self.width)
        vectors_by_id = dict(zip(queries["vec_id"].to_pylist(), vectors))
        depths = [
            depth
            for query_id, cells in true_cells.groupby("query_id")["cell"]
            for depth in self.router.get().depths(
                vectors_by_id[query_id], cells.tolist()
            )
        ]
        return replace(
            self, budget=int(np.quantile(depths or [1], recall, method="higher"))
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return up to ``k`` approximate neighbours per query as (query_id, rank, vec_id, score).

        ``score`` is the Euclidean distance in double precision, and ties go to the smaller id.
        The entry with the query's own ``vec_id`` is excluded. An empty index returns no rows.
        """
        queries = _nonzero_vectors(queries)
        n_queries, query_width = get_vector_shape(queries)
        router = self.router
        budget = max(self.budget, k + 1)
        width = max(self.width, query_width)

        def assign_shards(
            _: pa.Array, cells: pa.Array, uniform_hashes: pa.Array
        ) -> list:
            return [router.get().shards(cells.to_numpy(), uniform_hashes.to_numpy())]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(as_matrix(batch["embedding"], width)):
                    if routes := router.get().visits(query, budget):
                        shards, cells = map(pa.array, zip(*routes))
                        replicas = batch.take(np.full(len(routes), row))
                        yield replicas.append_column("shard", shards).append_column(
                            "cells", cells
                        )

        input_cols = col("embedding"), col("cell"), uniform_hash("vec_id")
        entries = with_python_columns(
            self.entries, "shard long", assign_shards, *input_cols
        )
        probe_schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
        probes = queries.mapInArrow(route_queries, probe_schema)
        n_blocks = partition_count(n_queries, self.block_queries)
        hits = search_tiles(
            entries, probes, n_blocks, partial(_rerank, width, k), "double"
        )
        return top_k_hits(hits, k, asc("score"))
