"""Exact substring deduplication with suffix arrays, keeping passages under the smallest id.

A corpus-wide suffix array does not fit on one machine, so suffixes are sampled at anchors and
bucketed by anchor (see :mod:`fragments`), and each bucket is sorted independently (see
:mod:`suffix_sort`). Fragments overlap and so take more space than the text. Anchors are therefore
processed in several passes, each of which cleans up its shuffle files before the next.

Skew is handled in two ways. Each task first sorts its fragments locally and shuffles only those
that may contain a window's first occurrence, so a very common passage is emitted once per chunk.
Hot anchors, which a sample shows in many different contexts, are bucketed by whole window instead.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    struct,
)

from quotegauge.llm.arrays import (
    change_mask,
    flatten_bytes,
    chunk_slices,
    find_runs,
    split_lists,
)
from quotegauge.llm.fragments import SPAN, Fragmenter, merge_spans
from quotegauge.llm.frames import uniform_hash, document_key, unique_column_name
from quotegauge.llm.repeats import Repeats
from quotegauge.llm.tables import materialize_table
from quotegauge.llm.tasks import CHUNK_BYTES, with_python_columns
from quotegauge.session import overridden_settings, get_shuffle_partitions

_SPAN_SCHEMA = "doc_id long, version long, start int, end int"
_PORTION_FRAGMENTS = 2**18
_SAMPLE_FRACTION = 1 / 64
_MAX_HOT_ANCHORS = 2**17
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _concat_buffers(
    buffers: Iterable[np.ndarray | bytes], dtype: np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), dtype)


def _extract_fragments(
    fragmenter: Fragmenter, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Fragment a batch's distinct documents in chunks, since fragmenting copies the text twice."""
    doc_ids = batch["doc_id"].to_numpy()
    versions = batch["version"].to_numpy()
    _, unique_rows = np.unique(np.stack([doc_ids, versions]), axis=1, return_index=True)
    for chunk in chunk_slices(
        pc.binary_length(batch["text"]).to_numpy()[unique_rows], CHUNK_BYTES
    ):
        rows = unique_rows[chunk]
        texts = flatten_bytes(batch["text"].take(rows))
        yield from fragmenter.cut(*texts, doc_ids[rows], versions[rows])


def _deduplicate_locally(
    fragmenter: Fragmenter,
    batches: Iterable[pa.RecordBatch],
    pass_index: int = 0,
    passes: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deduplicate a task's fragments in bounded chunks, yielding (spans, remaining fragments)."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for fragments in _extract_fragments(fragmenter, batch):
            # Assign passes by the key's high 32 bits so each pass fills its buckets evenly.
            pass_indices = (fragmenter.anchor_keys(fragments) >> 32) % passes
            buffer.append(fragments.compress(pass_indices == pass_index))
            if (n_buffered := n_buffered + len(buffer[-1])) >= _PORTION_FRAGMENTS:
                chunk = _concat_buffers(buffer, fragmenter.record)
                buffer = []
                n_buffered = 0
                yield fragmenter.sift(chunk)
    yield fragmenter.sift(_concat_buffers(buffer, fragmenter.record))


def _find_hot_anchors(
    texts: DataFrame, fragmenter: Fragmenter, hot_fragments: int
) -> np.ndarray:
    """Estimate the hot anchor keys from a sample. They affect load balancing, not results."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, fragments in _deduplicate_locally(fragmenter, batches):
            keys, counts = np.unique(
                fragmenter.anchor_keys(fragments), return_counts=True
            )
            yield pa.record_batch({"key": keys, "n": counts})

    hot_keys = (
        texts.filter(uniform_hash("doc_id") < _SAMPLE_FRACTION)
        .mapInArrow(count_anchors, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > hot_fragments * _SAMPLE_FRACTION)
    )
    return (
        hot_keys.orderBy(desc("n"), "key")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["key"]
        .to_numpy()
    )


@dataclass(frozen=True)
class _ShufflePass:
    """One shuffle pass. Each row is a compressed block of fragments or already resolved spans."""

    fragmenter: Fragmenter
    n_buckets: int
    hot_anchors: np.ndarray
    turn: int
    passes: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Run this pass and materialize the duplicate spans it finds."""

        def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for spans in self._bucket_spans(batches):
                yield pa.record_batch({name: spans[name].copy() for name in SPAN.names})

        with overridden_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            blocks = texts.mapInArrow(
                self._deal, "bucket long, is_settled boolean, parcel binary"
            )
            return materialize_table(
                blocks.groupBy("bucket").applyInArrow(find_spans, _SPAN_SCHEMA),
                "passages",
            )

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans, fragments in _deduplicate_locally(
            self.fragmenter, batches, self.turn, self.passes
        ):
            spans = merge_spans(spans)
            # Identical texts share a version, so mix in doc_id to spread their spans over buckets.
            yield self._parcels(spans, spans["doc_id"] ^ spans["version"])
            keys = self.fragmenter.anchor_keys(fragments)
            is_hot = np.isin(keys, self.hot_anchors)
            yield self._parcels(fragments.compress(~is_hot), keys[~is_hot])
            skewed = fragments.compress(is_hot)
            n_windows = skewed["n_windows"].astype(np.int64) * skewed["copies"]
            for chunk in chunk_slices(n_windows, _PORTION_FRAGMENTS):
                yield self._parcels(*self.fragmenter.single_windows(skewed[chunk]))

    def _parcels(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        buckets = keys.astype(np.int64) % self.n_buckets
        # A stable sort keeps each document's records together, which improves compression.
        order = np.sort(buckets << 32 | np.arange(len(records))) & 0xFFFFFFFF
        starts, sizes = find_runs(change_mask(buckets[order]))
        compress = zstandard.ZstdCompressor(level=1).compress
        bucketed = records.take(order)
        blocks = [
            compress(bucketed[i : i + size].tobytes()) for i, size in zip(starts, sizes)
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]],
                "is_settled": np.full(len(starts), records.dtype == SPAN),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )

    def _bucket_spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        dtype = self.fragmenter.record
        buffer = []
        n_buffered = 0
        limit = 2 * _PORTION_FRAGMENTS
        for batch in batches:
            for is_resolved, block in zip(
                batch["is_settled"].to_pylist(), batch["parcel"]
            ):
                if is_resolved:
                    yield np.frombuffer(decompress(block.as_py()), SPAN)
                    continue
                buffer.append(np.frombuffer(decompress(block.as_py()), dtype))
                if (n_buffered := n_buffered + len(buffer[-1])) > limit:
                    spans, pending = self.fragmenter.sift(
                        _concat_buffers(buffer, dtype)
                    )
                    buffer = [pending]
                    n_buffered = len(pending)
                    limit = max(limit, 2 * len(pending))
                    yield spans
        yield self.fragmenter.sift(_concat_buffers(buffer, dtype))[0]


def _find_repeated_spans(
    docs: DataFrame,
    fragmenter: Fragmenter,
    passes: int,
    bucket_bytes: int,
    hot_fragments: int,
) -> DataFrame:
    """Return (doc_id, version, start, end) spans covering all bytes to remove. They may overlap."""
    texts = (
        docs.filter(
            col("doc_id").isNotNull() & (octet_length("text") >= fragmenter.length)
        )
        .select(document_key().alias("document"), col("text").cast("binary"))
        .select("document.doc_id", "document.version", "text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(n_bytes / passes / bucket_bytes)
    n_buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))
    hot_keys = _find_hot_anchors(texts, fragmenter, hot_fragments)
    span_dfs = [
        _ShufflePass(fragmenter, n_buckets, hot_keys, i, passes).spans(texts)
        for i in range(passes)
    ]
    return reduce(DataFrame.union, span_dfs)


def _remove_spans(texts: pa.Array, found: pa.Array) -> list:
    """Return each text's remaining bytes and its removed spans, sorted and merged."""
    spans = np.zeros(len(flat_spans := found.flatten()), SPAN)
    spans["doc_id"] = found.value_parent_indices()
    spans["start"], spans["end"] = flat_spans.field("start"), flat_spans.field("end")
    spans = merge_spans(spans)
    counts = np.bincount(spans["doc_id"], minlength=len(texts))
    starts = spans["start"].tolist()
    ends = spans["end"].tolist()
    cleaned, offset = [], 0
    for text, n_spans in zip(texts.to_pylist(), counts.tolist()):
        rows = slice(offset, offset := offset + n_spans)
        cleaned.append(
            b"".join(text[a:b] for a, b in zip([0, *ends[rows]], [*starts[rows], None]))
        )
    merged = pa.record_batch({name: spans[name].copy() for name in ("start", "end")})
    return [cleaned, split_lists(merged.to_struct_array(), counts)]


def drop_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    passes: int = 3,
    bucket_bytes: int = 4 * 2**20,
    hot_fragments: int = 50_000,
) -> DataFrame:
    """Add ``kept``, the remaining UTF-8 bytes, and ``removed``, the merged (start, end) spans.

    A byte is removed if it is part of a ``length``-byte substring that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross documents.
    A span boundary can split a multibyte character, so ``kept`` is binary.

    The other parameters tune performance and never change the result. More ``passes`` use less disk
    but scan the texts more often. Each bucket holds the fragments of ``bucket_bytes`` of text, and
    an anchor with more than about ``hot_fragments`` fragments is spread over all buckets.

    A null text is treated as empty. Rows that share an id are not deduplicated against each other,
    and each gets a result for its own text. Rows with a null id keep all their bytes and do not
    affect other rows.
    """
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    spans = (
        _find_repeated_spans(
            docs, Fragmenter(length), passes, bucket_bytes, hot_fragments
        )
        .groupBy(document_key(col("version")).alias(key_col))
        .agg(collect_set(struct("start", "end")).alias(spans_col))
    )
    text = coalesce(col("text"), lit("")).cast("binary")
    output_schema = "kept binary, removed array<struct<start: int, end: int>>"
    joined = Repeats.of(docs).join(
        docs.withColumn(key_col, document_key()), spans, key_col
    )
    deduplicated = with_python_columns(
        joined, output_schema, _remove_spans, text, col(spans_col)
    )
    return deduplicated.drop(key_col, spans_col)
