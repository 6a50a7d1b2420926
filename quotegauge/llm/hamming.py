"""Link 64-bit fingerprints within a Hamming distance using deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. That segment's two values are either equal, or become equal once the
differing bit is replaced by a wildcard. Segments are twice as long as exact matching would allow,
which produces far fewer false-positive candidates (Zhang et al., "HmSearch", SSDBM 2013).

Variants are indexed per distinct segment value, so at most two values share a signature and the
equi-join can't be skewed. Fingerprints that share a value are verified in blocks of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
)

from quotegauge.llm.arrays import chunk_slices, concat_ranges
from quotegauge.llm.components import find_component_roots
from quotegauge.llm.frames import salted_left_join
from quotegauge.session import truncate_lineage

_COMPARISON_BATCH_SIZE = 2**19


def _segment_masks(max_distance: int) -> list[int]:
    n_segments = max_distance // 2 + 1
    boundaries = [64 * i // n_segments for i in range(n_segments + 1)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_segment_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group fingerprints into blocks of ``members`` by segment ``mask`` and ``value``."""
    masks = array(*[lit(mask).cast("long") for mask in _segment_masks(max_distance)])
    value = col("fingerprint").bitwiseAND(col("mask")).alias("value")
    entries = fingerprints.withColumn("mask", explode(masks)).select(
        "fingerprint", struct("mask", value).alias("segment")
    )
    sizes = entries.groupBy("segment").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    skewed_segments = sizes.filter(col("n_blocks") > 1)
    block = pmod(F.hash("fingerprint"), coalesce("n_blocks", lit(1))).alias("block")
    return (
        salted_left_join(entries, skewed_segments, "segment", salt_by="fingerprint")
        .groupBy("segment.mask", "segment.value", block)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _one_bit_neighbours(segments: DataFrame) -> DataFrame:
    """Return (mask, value, other) for pairs of segment values that differ in exactly one bit."""
    bits = lit((np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64))
    mask = col("mask")
    value = col("value")
    wildcard = col("wildcard")
    variants = (
        segments.withColumn("wildcard", explode(bits))
        .filter(mask.bitwiseAND(wildcard) != 0)
        .withColumn("rest", value.bitwiseAND(bitwise_not(wildcard)))
    )
    is_bit_set = value.bitwiseAND(wildcard) != 0
    join_keys = ["wildcard", "rest"]
    zero_variants = variants.filter(~is_bit_set).select(*join_keys, "mask")
    one_variants = variants.filter(is_bit_set).select(*join_keys)
    return zero_variants.join(one_variants, join_keys).select(
        "mask",
        col("rest").alias("value"),
        col("rest").bitwiseOR(wildcard).alias("other"),
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs (members, others) whose segment values differ in at most one bit."""
    segments = blocks.select("mask", "value").distinct()
    value_pairs = segments.withColumn("other", col("value")).union(
        _one_bit_neighbours(segments)
    )
    other_blocks = blocks.toDF("mask", "other", "other_block", "others")
    is_cross_pair = (col("value") != col("other")) | (col("block") < col("other_block"))
    is_self_pair = (col("block") == col("other_block")) & (size("members") > 1)
    return (
        value_pairs.join(blocks, ["mask", "value"])
        .join(other_blocks, ["mask", "other"])
        .filter(is_cross_pair | is_self_pair)
        .repartition("value", "other", "block", "other_block")
        .select("members", "others")
    )


def _find_close_pairs(
    candidates: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    members, others = candidates.columns
    left = members.flatten().to_numpy()
    right = others.values.to_numpy()
    row_idx = members.value_parent_indices().to_numpy()
    starts = others.offsets.to_numpy()[row_idx]
    counts = others.value_lengths().to_numpy()[row_idx]
    for part in chunk_slices(counts, _COMPARISON_BATCH_SIZE):
        a = np.repeat(left[part], counts[part])
        b = right[concat_ranges(starts[part], counts[part])]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield np.stack([a[is_match], b[is_match]])


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Return edges (a, b) that span the connected components of near-duplicate fingerprints.

    Distinct fingerprints match if they differ in at most ``max_distance`` bits. Each task reduces
    its verified pairs to a spanning forest, so a large cluster never produces a row per pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = np.zeros((2, 0), np.int64)
            for pairs in _find_close_pairs(batch, max_distance):
                forest = find_component_roots(np.hstack([forest, pairs]))
                forest = forest[:, forest[0] != forest[1]]
            yield pa.record_batch({"a": forest[0], "b": forest[1]})

    blocks = truncate_lineage(
        _build_segment_blocks(fingerprints, max_distance, block_size)
    )
    return _candidate_block_pairs(blocks).mapInArrow(
        verify_candidates, "a long, b long"
    )
