"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each dimension's postings are grouped into segments of equal value, and a segment's impact is the
magnitude of that value. Whole segments are added to the query accumulators in descending impact
order across all dimensions (Anh and Moffat, SIGIR 2006). By the Cauchy-Schwarz inequality, a row's
unread postings can change its score by at most their norm times the query's norm. A query
terminates early once that bound prunes all but a few candidates, which are then scored exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, xxhash64

from quotegauge.llm.arrays import change_mask, find_runs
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

# Queries in a batch share each segment scan; this size keeps their accumulators in the CPU cache.
_QUERY_BATCH_SIZE = 256
# Pruning is not worth attempting while more than this fraction of the squared impacts is unread.
_FIRST_CHECK_UNREAD_FRACTION = 0.1
_ROUNDING_TOLERANCE = 1e-9


def _quantise(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    values = np.floor(scale * as_matrix(vectors, width))
    if (values**2).sum(axis=1).max(initial=0) >= 2.0**63:
        raise ValueError(
            "a vector is too long for 64-bit inner products; use a smaller scale"
        )
    return values.astype(np.int64)


class ImpactIndex:
    """Inverted index over one shard's integer vectors, with impacts quantised to powers of two."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        postings = np.argsort(vectors.T, axis=1).ravel()
        dimensions = np.repeat(np.arange(vectors.shape[1]), len(vectors))
        values = vectors[postings, dimensions]
        segments = defaultdict(list)
        for start, length in zip(*find_runs(change_mask(dimensions, values))):
            if value := int(values[start]):
                rows = postings[start : start + length]
                segments[value.bit_length()].append((dimensions[start], value, rows))
        self._levels = [segments[level] for level in sorted(segments, reverse=True)]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[Hits]:
        """Yield each query's id with its top ``k`` row ids and scores, excluding self-matches."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            for query_idx, rows, _ in self.possible_members(batch, k + 1):
                rows = rows[self._ids[rows] != query_ids[start + query_idx]]
                scores = self._vectors[rows] @ batch[query_idx]
                top_k = np.lexsort((self._ids[rows], -scores))[:k]
                yield query_ids[start + query_idx], self._ids[rows[top_k]], scores[
                    top_k
                ]

    def possible_members(self, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """Yield (query index, candidate rows, number of levels read) for each query.

        The candidates are guaranteed to include the top ``k`` rows and any ties.
        """
        n_rows, width = self._vectors.shape
        sq_norms = (self._vectors**2).sum(axis=1)
        query_norms = np.linalg.norm(queries, axis=1)
        max_score = (math.sqrt(sq_norms.max()) + 1) * (query_norms.max() + 1)
        weights = queries.T.astype(
            np.min_scalar_type(-min(int(max_score) + 1, 2**63)), order="C"
        )
        scores = np.zeros((n_rows, len(queries)), weights.dtype)
        unread_sq_norms = sq_norms.copy()
        n_unread = np.count_nonzero(self._vectors)
        pending = np.arange(len(queries))
        for n_levels, segments in enumerate(self._levels or [[]], 1):
            for dimension, value, rows in segments:
                scores[rows] += value * weights[dimension]
                unread_sq_norms[rows] -= value**2
                n_unread -= len(rows)
            if unread_sq_norms.mean() > _FIRST_CHECK_UNREAD_FRACTION * sq_norms.mean():
                continue
            residuals = np.sqrt(unread_sq_norms) + _ROUNDING_TOLERANCE * np.sqrt(
                sq_norms
            )
            active = np.zeros(len(pending), bool)
            for column, (idx, partial) in enumerate(zip(pending, scores.T.copy())):
                rows = self._not_ruled_out(
                    queries[idx], partial + query_norms[idx] * residuals, k
                )
                # All other rows are pruned. Keep scanning only if it is cheaper than rescoring.
                active[column] = 0 < n_unread < len(rows) * width
                if not active[column]:
                    yield idx, rows, n_levels
            if not active.any():
                return
            pending = pending[active]
            scores = scores.compress(active, axis=1)
            weights = weights.compress(active, axis=1)

    def _not_ruled_out(
        self, query: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return rows whose upper bound meets a score threshold ``k`` rows are known to reach."""
        k = min(k, len(upper_bounds))
        top_rows = np.flatnonzero(upper_bounds >= np.partition(upper_bounds, -k)[-k])
        threshold = np.partition(self._vectors[top_rows] @ query, -k)[-k]
        return np.flatnonzero(upper_bounds >= threshold)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64.0,
    shard_rows: int = 8_192,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return up to ``k`` highest-scoring rows per query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to ``floor(scale * x)``, the score is the exact integer inner product, and ties go to
    the smaller id. The row with the query's own id is excluded. Each task indexes about
    ``shard_rows`` rows, hash-partitioned by id so that duplicate vectors don't cause skew, and
    runs about ``block_queries`` queries against them.

    Rows with a null id, and vectors that are null or contain a null or non-finite value, are
    dropped. Rows are deduplicated by id, short and empty vectors are zero-padded, and an empty
    input returns no rows. A vector whose scores could overflow 64 bits raises an error.
    """
    vectors = truncate_lineage(filter_valid_vectors(vectors))
    queries = truncate_lineage(filter_valid_vectors(queries))
    (n_rows, row_width), (n_queries, query_width) = get_vector_shape(
        vectors
    ), get_vector_shape(queries)
    n_shards = partition_count(n_rows, shard_rows)
    width = max(row_width, query_width)

    def search(shard: pa.Table, block: pa.Table) -> Iterator[Hits]:
        rows, weights = (
            _quantise(table["embedding"], width, scale) for table in (shard, block)
        )
        index = ImpactIndex(shard["vec_id"].to_numpy(), rows)
        return index.search(block["vec_id"].to_numpy(), weights, k)

    entries = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    )
    probes = queries.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    hits = search_tiles(
        entries, probes, partition_count(n_queries, block_queries), search, "long"
    )
    return top_k_hits(hits, k, desc("score"))
