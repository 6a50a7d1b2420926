"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
from collections import Counter

import pytest

from quotegauge.llm import queries
from quotegauge.llm.components import find_connected_components
from quotegauge.llm.hamming import build_spanning_edges
from quotegauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from quotegauge.session import MAX_TASK_GROUP_ROWS
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_recorded_rows,
    make_df,
)


def test_components_match_reference_on_recorded_documents(spark, recording):
    groups = plain.find_simhash_groups(
        read_recorded_rows(recording, "documents", "doc_id", "text")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in groups)
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    )
    assert (
        count_row_occurrences(queries.simhash_components(spark, recording)) == expected
    )


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_spanning_edges_preserve_connectivity_of_chains_and_dense_clusters(
    spark, as_if_large, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {rng.getrandbits(6 * max_distance + 4) for _ in range(200)}
    fingerprints_df = make_df(spark, zip(fingerprints), fingerprint="int64")
    edges = count_row_occurrences(
        build_spanning_edges(fingerprints_df, max_distance, block_size=16)
    )
    assert plain.components(fingerprints, edges) == plain.find_hamming_components(
        fingerprints, max_distance
    )


def test_components_are_merged_across_tasks(spark, configure):
    configure(MAX_TASK_GROUP_ROWS.key, 40)
    chain = [(node, node + 1) for node in range(-60, 60)]
    star = [(99, node) for node in range(100, 160)]
    edges = [*chain, *star, (2**63 - 1, -(2**63)), (200, 201), (201, 200)]
    labels = dict(
        find_connected_components(make_df(spark, edges, a="int64", b="int64")).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == set(
        plain.components({node for edge in edges for node in edge}, edges).values()
    )


def test_dense_cluster_avoids_pair_explosion(spark):
    fingerprints_df = spark.range(4_096).toDF("fingerprint")
    n_close_pairs = 4_096 * (12 + 66 + 220) // 2
    assert build_spanning_edges(fingerprints_df, 3).count() < n_close_pairs / 10


def test_groups_edge_case_rows_and_transitive_near_duplicates(spark):
    chain = [(100 + step, prose(8, 1_000 + 4 * step)) for step in range(20)]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in plain.find_simhash_groups(chain)
                if component_id == 100
            }
        )
        > 2
    )
    rows = make_edge_case_documents() + chain
    result = count_row_occurrences(
        near_duplicate_groups(
            add_clashing_columns(make_documents_df(spark, rows), "fingerprint")
        )
    ).elements()
    unsigned_result = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    )
    assert unsigned_result == Counter(plain.find_simhash_groups(rows))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *make_edge_case_documents(),
        (20, prose(7, 2_000)),
        (10, prose(7, 2_000).upper() + " more"),
    ]
    result = drop_near_duplicates(
        add_clashing_columns(make_documents_df(spark, rows))
    ).toArrow()
    assert count_row_occurrences(result, "doc_id") == Counter(
        zip([1, 4, 5, 7, 7, 9, 10, None, 2**63 - 1, -(2**63)])
    )
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
