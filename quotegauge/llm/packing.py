"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed into a vector, projected to a few dimensions and
mapped to a position on a Hilbert curve. Documents are range-sorted by that position and
concatenated, and the token stream is split at every multiple of the sequence length. Only the
final sequence may be shorter.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from quotegauge.llm.arrays import (
    flatten_bytes,
    chunk_slices,
    concat_ranges,
    split_bytes,
)
from quotegauge.llm.byte_pairs import BytePairEncoder, validate_byte_level_tokenizer
from quotegauge.llm.frames import document_key
from quotegauge.llm.hilbert import hilbert_keys
from quotegauge.llm.repeats import Repeats
from quotegauge.llm.tables import materialize_table
from quotegauge.llm.tasks import CHUNK_BYTES, WorkerLocal, with_python_columns
from quotegauge.session import get_shuffle_partitions

_FEATURE_BITS = 9
_DIMENSIONS = 4
_AXIS_BITS = 8
# Duplicates share a curve position, so an id hash breaks ties. The full key fits a double exactly.
_TIE_BITS = 20
_RANGES_PER_TASK = 8
_MAX_RANGES = 2**18
_SAMPLES_PER_RANGE = 16
_PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, curve_position long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


def curve_positions(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each document's Hilbert key, given flattened token ids and per-document counts."""
    n_features = 2**_FEATURE_BITS
    features = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _FEATURE_BITS
    )
    flat_indices = np.repeat(np.arange(len(counts)) * n_features, counts) + features
    hashed_counts = np.bincount(flat_indices, minlength=len(counts) * n_features)
    vectors = np.sqrt(hashed_counts.reshape(-1, n_features))
    vectors -= vectors.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = np.random.default_rng(0).standard_normal((n_features, _DIMENSIONS))
    # A unit vector's projections are standard normal; the logistic function makes them near-uniform.
    quantiles = 1 / (
        1 + np.exp(-1.7 * (vectors @ projection) / np.maximum(norms, 1e-9))
    )
    return hilbert_keys(
        np.minimum(quantiles * 2**_AXIS_BITS, 2**_AXIS_BITS - 1), _AXIS_BITS
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Return (document, ids, doc_tokens, curve_position, sort_key), with ids as packed bytes."""
    encoder = WorkerLocal(docs.sparkSession, partial(BytePairEncoder, tokenizer_json))

    def tokenize(texts: pa.Array) -> list:
        ids, counts = encoder.get().encode(texts)
        terminated_ids = np.insert(ids.astype(id_type), np.cumsum(counts), end_id)
        offsets = np.cumsum([0, *(counts + 1)]) * id_type.itemsize
        packed = split_bytes(terminated_ids.view(np.uint8), offsets)
        return [packed, counts + 1, curve_positions(ids, counts)]

    keyed = docs.select(document_key().alias("document"), "text")
    salted = Repeats.of(docs).dealt(keyed, "document", "share")
    df = with_python_columns(
        salted, "ids binary, doc_tokens long, curve_position long", tokenize
    )
    tiebreaker = pmod(xxhash64("document", "share"), lit(2**_TIE_BITS))
    sort_key = (shiftleft("curve_position", _TIE_BITS) + tiebreaker).cast("double")
    return df.withColumn("sort_key", sort_key).drop("text", "share")


def _assign_ranges(tokenized: DataFrame, range_tokens: int) -> DataFrame:
    """Add a ``range`` id that increases with the sort key, using splits from a bounded sample."""
    n_docs, n_tokens = tokenized.agg(count("*"), F.sum("doc_tokens")).first()
    min_ranges = _RANGES_PER_TASK * get_shuffle_partitions(tokenized.sparkSession)
    n_ranges = min(
        max(math.ceil((n_tokens or 0) / range_tokens), min_ranges), _MAX_RANGES
    )
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_docs, 1))
    sample = (
        tokenized.select("sort_key")
        .sample(fraction, seed=0)
        .toArrow()["sort_key"]
        .to_numpy()
    )
    splits = np.union1d(np.sort(sample)[::_SAMPLES_PER_RANGE], [0.0]).tolist()
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="sort_key", outputCol="range"
    )
    return bucketizer.transform(tokenized).withColumn(
        "range", col("range").cast("long")
    )


def _with_token_offsets(tokenized: DataFrame, range_tokens: int) -> DataFrame:
    """Add ``before``, each document's global token offset in Hilbert curve order."""
    bucketed = _assign_ranges(tokenized, range_tokens)
    totals = (
        bucketed.groupBy("range")
        .agg(F.sum("doc_tokens").alias("n"))
        .toArrow()
        .sort_by("range")
    )
    sizes = totals["n"].to_numpy()
    starts = pa.table(
        {"range": totals["range"], "range_start": np.cumsum(sizes) - sizes}
    )
    window = Window.partitionBy("range").orderBy("sort_key", "document")
    running_total = F.sum("doc_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(
        broadcast(bucketed.sparkSession.createDataFrame(starts)), "range"
    )
    return joined.withColumn(
        "before", col("range_start") + running_total - col("doc_tokens")
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, sequence_length: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces at sequence boundaries."""
    doc_start = batch["before"].to_numpy()
    doc_end = doc_start + batch["doc_tokens"].to_numpy()
    n_pieces = (doc_end - 1) // sequence_length - doc_start // sequence_length + 1
    doc = np.repeat(np.arange(len(batch)), n_pieces)
    seq_id = concat_ranges(doc_start // sequence_length, n_pieces)
    seq_start = seq_id * sequence_length
    start = np.maximum(doc_start[doc], seq_start)
    end = np.minimum(doc_end[doc], seq_start + sequence_length)
    ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
    id_offsets = np.append(0, np.cumsum(end - start))
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc)
                for name in ("doc_id", "doc_tokens", "curve_position")
            },
            "start": start - doc_start[doc],
            "length": end - start,
            "sequence_id": seq_id,
            "offset": start - seq_start,
            "ids": split_bytes(ids.view(np.uint8), id_offsets * ids.itemsize).cast(
                "binary"
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = 2_048,
    range_tokens: int = 2**24,
) -> DataFrame:
    """Return one row per document piece in a sequence; each token belongs to exactly one piece.

    Each document is encoded with the byte-level ``tokenizers`` file and terminated by ``end_id``.
    The output columns are ``doc_id``, ``doc_tokens``, ``curve_position``, the piece's ``start``
    within its document, its ``length``, its ``sequence_id``, its ``offset`` within that sequence,
    and its ``ids`` as little-endian 32-bit integers. Texts are tokenized once and their ids are
    shuffled once, in ranges of up to about ``range_tokens``, which does not affect the result.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id, and other columns are ignored. A hash of the id breaks ties on the curve.
    Input partitioning only affects tie-breaking for rows with too many duplicates for one task.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(tokenizer_json)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunk_slices(4 * batch["doc_tokens"].to_numpy(), CHUNK_BYTES):
                yield _split_at_sequence_boundaries(
                    batch[part], sequence_length, id_type
                )

    tokenized = materialize_table(
        _tokenize_documents(docs, tokenizer_json, end_id, id_type), "tokens"
    )
    offsets_df = _with_token_offsets(tokenized, range_tokens)
    input_df = offsets_df.select(
        "document.doc_id", "doc_tokens", "curve_position", "before", "ids"
    )
    return input_df.mapInArrow(split_documents, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2_048
) -> DataFrame:
    """Concatenate pieces into padded sequences: (sequence_id, doc_ids, offsets, n_tokens, ids)."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "n_tokens",
            rpad(tokens, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )
