"""Tests for suffix sorting and passage deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotegauge.llm import queries, repeated_passages, suffix_sort
from quotegauge.llm.arrays import flatten_bytes
from quotegauge.llm.fragments import Fragmenter, merge_spans
from quotegauge.llm.repeated_passages import drop_repeated_passages
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_recorded_rows,
)


def assert_sorts_suffixes(suffixes: np.ndarray, group_sizes: list[int]) -> None:
    order, lcp_lengths = suffix_sort.sort_suffixes(suffixes, np.array(group_sizes))
    keys = list(
        zip(np.repeat(range(len(group_sizes)), group_sizes), map(bytes, suffixes))
    )
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    pairs = zip([(-1, b""), *sorted(keys)], sorted(keys))
    expected = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1 for a, b in pairs
    ]
    assert lcp_lengths.tolist() == expected


@pytest.mark.parametrize("depth", [1, 8, 50])
def test_sorts_suffixes_within_each_group(depth):
    text = np.random.default_rng(depth).choice(np.uint8([0, 255]), 400, p=[0.9, 0.1])
    assert_sorts_suffixes(
        np.lib.stride_tricks.sliding_window_view(text, depth)[:300], [1, 2, 3, 37, 257]
    )


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    original_powers = suffix_sort._powers
    attempts = []

    def collide_on_first_attempt(attempt, depth):
        attempts.append(attempt)
        return original_powers(attempt, depth) if attempt else np.ones(depth, np.uint32)

    monkeypatch.setattr(suffix_sort, "_powers", collide_on_first_attempt)
    assert_sorts_suffixes(
        np.random.default_rng(0).integers(0, 3, (200, 12), np.uint8), [200]
    )
    assert attempts == [0, 1]


def extract_fragments(fragmenter: Fragmenter, texts: list[str]) -> np.ndarray:
    ids = np.arange(len(texts))
    blocks = fragmenter.cut(*flatten_bytes(pa.array(texts)), ids, ids)
    return np.concatenate([np.zeros(0, fragmenter.record), *blocks])


repeated_strings = st.builds(
    str.__mul__, st.text("a\0é", min_size=1, max_size=5), st.integers(1, 12)
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(repeated_strings).map("".join), min_size=2),
    st.integers(9, 24),
    st.booleans(),
)
def test_fragments_cover_all_windows_of_repetitive_texts(
    texts, length, use_single_windows
):
    fragmenter = Fragmenter(length)
    fragments = extract_fragments(fragmenter, texts)
    spans, _ = fragmenter.sift(
        fragmenter.single_windows(fragments)[0] if use_single_windows else fragments
    )
    results = plain.remove_repeated_passages(enumerate(texts), length)
    expected = [
        (doc_id, doc_id, *span)
        for doc_id, _, removed_spans in results
        for span in removed_spans
    ]
    assert merge_spans(spans).tolist() == expected


def test_long_periodic_text_produces_few_fragments():
    assert (
        len(extract_fragments(Fragmenter(50), ["word " * 200_000, "a" * 1_000_000]))
        < 200
    )


def count_outcomes(result: pa.Table) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["kept"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
        )
        for row in result.to_pylist()
    )


def test_passage_dedup_matches_reference_on_recorded_documents(spark, recording):
    rows = read_recorded_rows(recording, "documents", "doc_id", "text")
    expected = Counter()
    for doc_id, retained_bytes, removed_spans in plain.remove_repeated_passages(
        rows, 50
    ):
        n_removed_bytes = sum(end - start for start, end in removed_spans)
        expected[
            doc_id,
            len(retained_bytes) + n_removed_bytes,
            n_removed_bytes,
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        ] += 1
    assert count_row_occurrences(queries.passage_dedup(spark, recording)) == expected


def test_hot_anchors_and_small_batches_do_not_affect_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "_PORTION_FRAGMENTS", 40)
    rng, phrase = random.Random(0), prose(0)[:44]
    rows = [
        (doc_id, prose(doc_id, 3) + phrase + prose(rng.randrange(40), 9))
        for doc_id in range(600)
    ]
    docs_df = make_documents_df(spark, rows).repartition(4)
    result = drop_repeated_passages(
        docs_df, passes=2, bucket_bytes=2_000, hot_fragments=64
    ).toArrow()
    assert count_outcomes(result) == Counter(plain.remove_repeated_passages(rows, 50))


def test_handles_edge_case_rows(spark):
    base_text = prose(9)
    rows = [
        *make_edge_case_documents(),
        (20, base_text[:50]),
        (21, base_text[:49]),
        (22, base_text[49:]),
        (23, base_text[:90]),
    ]
    rows += [(30, base_text[100:160] + "é"), (31, base_text[100:160] + "è")]
    rows += [(40, "ab" * 40), (41, "ab" * 90_000)]
    result = drop_repeated_passages(
        add_clashing_columns(make_documents_df(spark, rows), "kept")
    ).toArrow()
    assert count_outcomes(result) == Counter(plain.remove_repeated_passages(rows, 50))
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents_df(spark, [])).isEmpty()
