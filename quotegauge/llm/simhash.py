"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, spark_partition_id, struct
from xxhash import xxh64_intdigest

from quotegauge.llm.components import find_connected_components
from quotegauge.llm.frames import (
    columns_except,
    document_key,
    salted_left_join,
    unique_column_name,
)
from quotegauge.llm.hamming import build_spanning_edges
from quotegauge.llm.tasks import with_python_columns
from quotegauge.session import truncate_lineage

HASH_SEED = 42
# Small enough that the per-bit counts of one block fit in uint16.
_BLOCK_SHINGLES = 60_000


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield XXH64 hashes of word shingles in blocks. A text with too few words is one shingle."""
    # On bytes, lower() and split() handle only A-Z and ASCII whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    for start in range(0, n_shingles, _BLOCK_SHINGLES):
        shifted = [words[i : i + _BLOCK_SHINGLES] for i in range(start, start + width)]
        shingles = map(b" ".join, zip(*shifted))
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * counts > n_shingles).tobytes(), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash with the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle
    counts. A text that is null or has no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast("binary").to_pylist()
            ]
        ]

    return with_python_columns(docs, "fingerprint long", compute_fingerprints)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and input partition id (``origin``)."""
    partition_id = spark_partition_id().alias("origin")
    keyed = docs.select(document_key().alias("document"), partition_id, "text")
    return truncate_lineage(with_fingerprints(keyed, shingle_words).drop("text"))


def _cluster_fingerprints(documents: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's minimum document key (``first``) and ``component``."""
    distinct = truncate_lineage(
        documents.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges = build_spanning_edges(distinct.select("fingerprint"), max_distance)
    components = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    clusters = distinct.join(components, "fingerprint", "left")
    return clusters.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. No match is missed, and exact
    duplicates add no comparisons because only distinct fingerprints are compared.

    Texts that are null or have no words are connected through fingerprint zero. Each duplicate row
    gets its own result. Rows with a null id are clustered as usual but never supply the
    ``component_id``, which is null only if no member has an id.
    """
    documents = _fingerprint_documents(docs, shingle_words)
    clusters = truncate_lineage(_cluster_fingerprints(documents, max_distance))
    component_ids = clusters.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    joined = salted_left_join(
        clusters, component_ids, "component", salt_by="fingerprint"
    )
    labels = joined.select("fingerprint", "component_id")
    salt_key = struct("document", "origin")
    labelled = salted_left_join(documents, labels, "fingerprint", salt_by=salt_key)
    return labelled.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. If it has duplicates, only one is kept.
    """
    clusters = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    representatives = clusters.groupBy("component").agg(F.min("first").alias(key_col))
    tiebreaker = struct(*columns_except(docs, ["text"])).cast("string")
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .filter(col(rank_col) == 1)
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, rank_col
    )
