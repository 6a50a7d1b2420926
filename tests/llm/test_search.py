"""Tests for nearest-neighbor and maximum inner product search against brute-force references."""

from itertools import product

import numpy as np
import pytest
from pyspark.errors import PythonException

from quotegauge.llm import queries
from quotegauge.llm.impact_search import ImpactIndex, top_inner_products
from quotegauge.llm.multi_index import MultiIndex, ascending_pairs
from tests.builders import INF, NAN
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.llm import plain
from tests.llm.corpus import (
    add_clashing_columns,
    make_embeddings_df,
    read_recorded_rows,
)

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0, 0.0]),
    (1, [1.0, 0.0, 0.0]),
    (3, [0.0, -1.0, 0.5]),
    (2, [0.0, -1.0, 0.5]),
    (4, [-2.0]),
    (5, [0.0, 0.0, 0.0]),
    (6, []),
    (7, None),
    (8, [1.0, None, 0.0]),
    (9, [1.0, NAN, 0.0]),
    (10, [-INF, 0.0, 0.0]),
    (None, [1.0, 0.0, 0.0]),
]
NONZERO_VECTORS = {1: [1, 0, 0], 2: [0, -1, 0.5], 3: [0, -1, 0.5], 4: [-2, 0, 0]}


def make_clustered_vectors(n_rows: int) -> dict:
    """Generate clustered vectors keyed by ID, a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 8))[rng.integers(20, size=n_rows)]
    vectors += rng.normal(0, 0.3, (n_rows, 8))
    vectors[::3] = vectors[0]
    return dict(enumerate(vectors.tolist()))


def recall(result_df, ground_truth) -> float:
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    hits = [
        row for row in collect_rows(result_df) if (row[0], row[2]) in expected_scores
    ]
    assert all(
        row[3] == pytest.approx(expected_scores[row[0], row[2]], rel=1e-12)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_cells_are_visited_once_in_order_of_total_distance():
    first, second = [0, 1, 1, 7], [0, 2, 3]
    visited = list(ascending_pairs(first, second))
    assert sorted(visited) == list(product(range(4), range(3)))
    assert [first[i] + second[j] for i, j in visited] == sorted(
        map(sum, product(first, second))
    )


def test_nearest_neighbor_recall_on_recorded_embeddings(spark, recording):
    vectors = dict(read_recorded_rows(recording, "embeddings", "vec_id", "embedding"))
    ground_truth = plain.find_nearest_neighbors(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert recall(queries.nearest_neighbours(spark, recording), ground_truth) >= 0.9


def test_untuned_index_is_exact_and_tuned_index_has_small_budget(spark, as_if_large):
    vectors = make_clustered_vectors(1_500)
    embeddings_df = make_embeddings_df(spark, vectors.items())
    ground_truth = plain.find_nearest_neighbors(vectors, range(0, 1_500, 20), 10)
    index = MultiIndex.build(
        embeddings_df, sample_size=600, shard_rows=128, block_queries=40
    )
    assert_same_rows(
        index.search(embeddings_df.filter("vec_id % 20 = 0")), ground_truth
    )
    tuned_index = index.tuned()
    assert tuned_index.budget < len(vectors) / 5
    assert (
        recall(
            tuned_index.search(embeddings_df.filter("vec_id % 20 = 0")), ground_truth
        )
        >= 0.9
    )


def test_nearest_neighbor_search_handles_edge_case_rows(spark):
    embeddings_df = add_clashing_columns(
        make_embeddings_df(spark, EDGE_CASE_ROWS), "rank", "score", "cell", "block"
    )
    result_df = MultiIndex.build(embeddings_df).tuned().search(embeddings_df)
    assert_same_rows(
        result_df, plain.find_nearest_neighbors(NONZERO_VECTORS, NONZERO_VECTORS, 10)
    )


def test_empty_index_returns_no_rows(spark):
    index = MultiIndex.build(make_embeddings_df(spark, [])).tuned()
    assert index.search(make_embeddings_df(spark, EDGE_CASE_ROWS)).isEmpty()


def test_inner_products_match_sql_on_recorded_embeddings(spark, recording):
    expected = run_sql(queries.BEST_INNER_PRODUCTS_SQL, recording)
    assert_same_rows(queries.best_inner_products(spark, recording), expected)


def test_sharding_and_query_batching_preserve_scores_and_tie_order(spark):
    vectors = make_clustered_vectors(600)
    embeddings_df = make_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = top_inner_products(
        embeddings_df, queries_df, shard_rows=150, block_queries=10
    )
    assert_same_rows(
        result_df, plain.find_top_inner_products(vectors, range(0, 600, 20), 20)
    )


@pytest.mark.parametrize("spread", [1, 3, 1_000, 2**29])
def test_impact_index_is_exact_across_signs_and_magnitudes(spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (300, 6))
    hits = ImpactIndex(np.arange(300), vectors).search(np.arange(300), vectors, 5)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    assert {query_id: vec_ids.tolist() for query_id, vec_ids, _ in hits} == dict(
        enumerate(expected)
    )


def test_search_terminates_early_once_top_k_is_guaranteed():
    vectors = np.random.default_rng(0).integers(1, 4, (1_000, 8))
    vectors[:5] *= 100
    index = ImpactIndex(np.arange(1_000), vectors)
    [(_, candidates, n_levels)] = index.possible_members(np.ones((1, 8), int), 5)
    assert (candidates.tolist(), n_levels) == ([0, 1, 2, 3, 4], 2)


def test_inner_product_search_handles_edge_case_rows(spark):
    embeddings_df = add_clashing_columns(
        make_embeddings_df(spark, EDGE_CASE_ROWS), "rank", "score", "block"
    )
    valid_vectors = NONZERO_VECTORS | {5: [0, 0, 0], 6: [0, 0, 0]}
    assert_same_rows(
        top_inner_products(embeddings_df, embeddings_df),
        plain.find_top_inner_products(valid_vectors, valid_vectors, 20),
    )
    assert top_inner_products(make_embeddings_df(spark, []), embeddings_df).isEmpty()


def test_inner_product_search_raises_on_potential_overflow(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1e30]), (2, [1.0])])
    with pytest.raises(PythonException, match="smaller scale"):
        top_inner_products(embeddings_df, embeddings_df).collect()
