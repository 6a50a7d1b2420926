"""Tests that rows with duplicate IDs get independent results and that hot keys cause no skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from quotegauge.llm import parameters
from quotegauge.llm.packing import pack_documents
from quotegauge.llm.repeated_lines import drop_repeated_lines
from quotegauge.llm.repeated_passages import drop_repeated_passages
from quotegauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
)

# Two texts whose 32-bit hashes collide. Expect several collisions in a few hundred thousand texts.
FIRST = "note 2112605294"
SECOND = "note ba62e87610"
N_REPEATS = 1_600


def test_near_dedup_keeps_null_id_rows_with_colliding_hashes(spark):
    docs_df = make_documents_df(spark, [(None, FIRST), (None, SECOND)])
    assert docs_df.select(F.hash("text")).distinct().count() == 1
    assert count_row_occurrences(
        drop_near_duplicates(docs_df)
    ) == count_row_occurrences(docs_df)


def test_unique_text_sharing_id_with_duplicate_is_unchanged(spark):
    docs_df = make_documents_df(spark, [(1, FIRST), (2, FIRST), (2, SECOND)])
    expected = Counter([(1, FIRST), (2, ""), (2, SECOND)])
    assert (
        count_row_occurrences(drop_repeated_lines(docs_df), "doc_id", "text")
        == expected
    )
    deduped_df = drop_repeated_passages(docs_df, length=10, passes=1)
    assert (
        count_row_occurrences(deduped_df.select("doc_id", col("kept").cast("string")))
        == expected
    )


@pytest.fixture
def crowd(spark, as_if_large, configure):
    """Return a skewed DataFrame with the same text once under ID 1 and many times under ID 2."""
    configure("spark.sql.adaptive.enabled", False)
    doc_id = least(col("id") + 1, lit(2)).alias("doc_id")
    range_df = spark.range(1 + N_REPEATS, numPartitions=16)
    return add_clashing_columns(range_df.select(doc_id, lit(FIRST).alias("text")))


def collect_and_assert_no_skew(df):
    """Collect to an Arrow table, asserting that every partition has fewer than half the rows."""
    result = df.withColumn("task", spark_partition_id()).toArrow()
    assert max(count_row_occurrences(result, "task").values()) < len(result) / 2
    return result


def test_line_dedup_handles_hot_key_without_skew(crowd):
    result = collect_and_assert_no_skew(drop_repeated_lines(crowd))
    assert count_row_occurrences(result, "doc_id", "text", "n_dropped") == {
        (1, FIRST, 0): 1,
        (2, "", 1): N_REPEATS,
    }
    assert_clashing_columns_preserved(result)


def test_line_dedup_preserves_null_id_rows_without_skew(crowd):
    result = collect_and_assert_no_skew(
        drop_repeated_lines(crowd.replace(2, None, "doc_id"))
    )
    assert count_row_occurrences(result, "doc_id", "text") == {
        (1, FIRST): 1,
        (None, FIRST): N_REPEATS,
    }


def test_passage_dedup_handles_hot_key_without_skew(crowd):
    result = collect_and_assert_no_skew(
        drop_repeated_passages(crowd, length=10, passes=1)
    )
    assert count_row_occurrences(result, "doc_id", "kept") == {
        (1, FIRST.encode()): 1,
        (2, b""): N_REPEATS,
    }
    assert_clashing_columns_preserved(result)


def test_near_duplicate_grouping_handles_hot_key_without_skew(crowd):
    result = collect_and_assert_no_skew(near_duplicate_groups(crowd))
    assert count_row_occurrences(result, "doc_id", "component_id") == {
        (1, 1): 1,
        (2, 1): N_REPEATS,
    }


def test_packing_handles_hot_key_without_skew_or_gaps(crowd):
    path = parameters.tokenizer_file(parameters.BYTE_PAIR_FILE)
    result = collect_and_assert_no_skew(
        pack_documents(crowd, path, 1, sequence_length=50)
    )
    position = 0
    for *location, length in sorted(
        count_row_occurrences(result, "sequence_id", "offset", "length").elements()
    ):
        assert tuple(location) == divmod(position, 50)
        position += length
    assert position == (1 + N_REPEATS) * result["doc_tokens"][0].as_py()
