"""Score text toxicity after normalizing leetspeak, spacing and repeated characters."""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from quotegauge.llm.arrays import chunk_slices
from quotegauge.llm.char_model import CharModel, count_ngrams, ngram_hashes
from quotegauge.llm.cues import Cue, CueMatcher, CueStatistics, cues_in
from quotegauge.llm.deobfuscation import Deobfuscator
from quotegauge.llm.simhash import shingle_hashes
from quotegauge.llm.tables import materialize_table
from quotegauge.llm.tasks import CHUNK_BYTES, WorkerLocal, with_python_columns
from quotegauge.operators.lookup import can_broadcast
from quotegauge.session import cached, truncate_lineage

_SKETCH_WORDS = 5
_SKETCH_FACTORS = (
    np.random.default_rng(0).integers(2**64, size=(8, 1), dtype=np.uint64) | 1
)
# Offensive words are obfuscated far more often than others, so cues are upweighted to this
# fraction of the training data for the decoder's language model.
_CUE_FRACTION = 0.05
_BITMAP_WORDS = 2**18


def _labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct (label, text) pairs of all labelled documents.

    A bitmap of hashed labelled ids filters out most unlabelled texts before the join's shuffle.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("label")
    ).dropna()
    word_index = pmod(F.hash(col("doc_id").cast("string")), lit(_BITMAP_WORDS)).alias(
        "word"
    )
    bit = expr("shiftleft(1L, int(pmod(xxhash64(string(doc_id)), 64)))")
    bitmap = valid_labels.groupBy(word_index).agg(bit_or(bit).alias("bits"))
    probed = (
        docs.select("doc_id", "text", word_index)
        .dropna()
        .join(broadcast(bitmap), "word")
    )
    texts = probed.where(bit.bitwiseAND(col("bits")) != 0).join(
        valid_labels.distinct(), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize_table(
        deduplicated.select("label", "text").distinct(), "examples"
    )


def _minhash_signature(text: str) -> list[int]:
    """Compute the text's MinHash signature. Near-duplicates share most of its values."""
    signature = np.full(len(_SKETCH_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for hashes in shingle_hashes(text.encode(), _SKETCH_WORDS):
        signature = np.minimum(signature, (_SKETCH_FACTORS * hashes).min(axis=1))
    return signature.view(np.int64).tolist()


def _find_near_duplicates(restored: DataFrame) -> DataFrame:
    """Return keys that share at least half their MinHashes with smaller keys of the same label."""
    hashes = restored.select("key", "label", explode("sketch").alias("hash"))
    min_keys = hashes.groupBy("label", "hash").agg(F.min("key").alias("key"))
    new_counts = min_keys.groupBy("key").agg(count("*").alias("n_new"))
    hash_counts = restored.select(
        "key", size(array_distinct("sketch")).alias("n_hashes")
    )
    n_shared = col("n_hashes") - coalesce("n_new", lit(0))
    return (
        hash_counts.join(new_counts, "key", "left")
        .where(2 * n_shared >= len(_SKETCH_FACTORS))
        .select("key")
    )


def _deobfuscate_and_deduplicate(
    examples: DataFrame, model: CharModel
) -> tuple[DataFrame, Counter]:
    """Return deobfuscated (label, words) rows without near-duplicates, and the count per label.

    Without deduplication, every rare word in a frequently copied toxic text would look like a cue.
    """
    deobfuscator = WorkerLocal(examples.sparkSession, partial(Deobfuscator, model))

    def process_batch(texts: pa.Array) -> list:
        restored = deobfuscator.get().restore(texts.to_pylist())
        return [restored, [_minhash_signature(text) for text in restored]]

    keyed = examples.withColumn("key", xxhash64("label", "text"))
    restored = with_python_columns(
        keyed, "words string, sketch array<long>", process_batch
    )
    restored = materialize_table(restored.drop("text"), "restored")
    duplicates = truncate_lineage(_find_near_duplicates(restored))
    deduplicated = restored.join(
        broadcast(duplicates) if can_broadcast(duplicates) else duplicates,
        "key",
        "left_anti",
    )
    return deduplicated, Counter(dict(deduplicated.groupBy("label").count().collect()))


def _count_cues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for chunk in chunk_slices(frame["words"].str.len().to_numpy(), CHUNK_BYTES):
            for label, texts in frame.iloc[chunk].groupby("label")["words"]:
                counts = Counter(chain.from_iterable(map(cues_in, texts)))
                cues = pd.DataFrame(list(counts), columns=["stem", "share"])
                yield cues.assign(label=label, n=list(counts.values()))


def _select_candidate_cues(examples: DataFrame, limit: int) -> pd.DataFrame:
    """Return the most frequent cues found mostly in toxic texts, breaking ties by longer stem."""
    toxic = col("toxic")
    clean = col("clean")
    is_toxic = col("label").cast("long")
    counts = (
        examples.select("label", "words")
        .mapInPandas(_count_cues, "stem string, share double, label boolean, n long")
        .groupBy("stem", "share")
        .agg(F.sum(col("n") * is_toxic).alias("toxic"), F.sum("n").alias("n"))
        .where(col("n") > 1)
        .withColumn("clean", col("n") - toxic)
    )
    with cached(counts):
        eligible = counts.where((toxic > 1) & (toxic > clean))
        ranked = eligible.orderBy(toxic.desc(), length("stem").desc(), "stem", "share")
        candidates = ranked.limit(limit).toArrow().to_pandas()
        n_tried = dict(counts.groupBy("share").count().collect())
    return candidates.assign(n_tried=candidates["share"].map(n_tried))


def _learn_cues(
    examples: DataFrame, label_counts: Counter, max_cues: int
) -> tuple[dict[Cue, float], float]:
    candidates = _select_candidate_cues(examples, max_cues)
    cues = list(zip(candidates["stem"], candidates["share"]))
    matcher = WorkerLocal(examples.sparkSession, partial(CueMatcher, cues))

    def match_batch(texts: pa.Array) -> list:
        return [[matcher.get().positions(text) for text in texts.to_pylist()]]

    toxic = examples.where("label")
    matched = with_python_columns(toxic, "held array<long>", match_batch, col("words"))
    cue_stats = CueStatistics(
        candidates=cues,
        n_tried=candidates["n_tried"].to_numpy(float),
        matches=truncate_lineage(matched.select("held")),
        positives=candidates["toxic"].to_numpy(),
        negatives=candidates["clean"].to_numpy(),
        n_positive=label_counts[True],
        n_negative=label_counts[False],
    )
    return cue_stats.learn()


def _fit_cue_boosted_model(
    cues: Mapping[Cue, float], counts: pd.DataFrame
) -> CharModel:
    ngrams = [ngram for stem, _ in cues for ngram in ngram_hashes(stem).view(np.int64)]
    weight = 1 + int(_CUE_FRACTION * counts["n"].sum() / max(len(ngrams), 1))
    pseudocounts = pd.DataFrame({"gram": np.array(ngrams, np.int64), "n": weight})
    return CharModel.fit(pd.concat([counts[["gram", "n"]], pseudocounts]))


@dataclass(frozen=True)
class ToxicityModel:
    """A character language model for deobfuscation, plus a toxicity probability for each cue."""

    characters: CharModel
    cues: Mapping[Cue, float]
    base_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, *, max_cues: int = 50_000
    ) -> "ToxicityModel":
        """Train on all documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

        Candidates are the ``max_cues`` most frequent cues found mostly in toxic texts. Null ids,
        labels and texts are ignored, and duplicates count once. If an id has several texts, the
        first in sort order is used. Without toxic examples, no cues are learned and every text
        scores low.
        """
        examples = _labelled_examples(docs, labels)
        counts = count_ngrams(examples)
        deduplicated, label_counts = _deobfuscate_and_deduplicate(
            examples, CharModel.fit(counts)
        )
        cues, base_rate = _learn_cues(deduplicated, label_counts, max_cues)
        return cls(_fit_cue_boosted_model(cues, counts), cues, base_rate)

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add ``restored``: the lowercase, space-separated words that :meth:`score` matches on."""
        deobfuscator = WorkerLocal(
            docs.sparkSession, partial(Deobfuscator, self.characters)
        )

        def restore_batch(texts: pa.Array) -> list:
            restored = deobfuscator.get().restore(texts.to_pylist())
            return [[" ".join(text.split()) for text in restored]]

        return with_python_columns(docs, "restored string", restore_batch)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1 and the matched ``toxic_cues``, without a shuffle.

        Only ``text`` is read, so duplicate rows get the same score. Texts with no matching cue,
        including null and empty texts, get the base rate.
        """
        cues = list(self.cues)
        base_clean_prob = 1 - self.base_rate
        clean_probs = 1 - np.array(list(self.cues.values()))
        deobfuscator = WorkerLocal(
            docs.sparkSession, partial(Deobfuscator, self.characters)
        )
        matcher = WorkerLocal(docs.sparkSession, partial(CueMatcher, cues))

        def score_batch(texts: pa.Array) -> list:
            matches = list(
                map(
                    matcher.get().positions,
                    deobfuscator.get().restore(texts.to_pylist()),
                )
            )
            scores = [
                1 - base_clean_prob * clean_probs[indices].prod() for indices in matches
            ]
            return [
                scores,
                [sorted({cues[i][0].strip() for i in indices}) for indices in matches],
            ]

        return with_python_columns(
            docs, "toxicity double, toxic_cues array<string>", score_batch
        )
