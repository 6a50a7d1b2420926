"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is treated as lowercase words: any non-letter is a word boundary, and contexts never cross a
boundary. An n-gram hash packs the 16-bit hashes of its characters, with the last character in the
lowest bits, so its context can be extracted with a shift and its suffix with a mask.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quotegauge.llm.arrays import to_code_points, map_characters
from quotegauge.llm.tasks import text_blocks, sanitised_text

ORDER = 4
_BITS_PER_CHAR = 16
_BOUNDARY = 0
_BLOCK_CHARACTERS = 2**21


def _encode_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _BOUNDARY
    return (ord(character.lower()[0]) - 1) % (2**_BITS_PER_CHAR - 1) + 1


def ngram_hashes(text: str) -> np.ndarray:
    """Return the hash of the n-gram ending at each character, or zero for a repeated boundary."""
    lagged = map_characters(to_code_points(text), _encode_char, np.uint16)
    in_word = lagged[:-1] != _BOUNDARY
    ngrams = np.zeros((len(text), ORDER), "<u2")
    for lag in range(ORDER):
        ngrams[lag:, lag] = lagged
        lagged = lagged[:-1] * in_word[lag:]
    return ngrams.view("<u8").ravel()


def _ngram_suffixes(ngrams: np.ndarray, n_characters: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_BITS_PER_CHAR * n_characters) - 1)


@dataclass(frozen=True)
class _SortedHashLookup:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, query_hashes: np.ndarray, default: float) -> np.ndarray:
        if len(self.hashes) == 0:
            return np.full(len(query_hashes), default)
        indices = np.searchsorted(self.hashes[:-1], query_hashes)
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    levels: tuple[tuple[_SortedHashLookup, _SortedHashLookup], ...]

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> "CharModel":
        """Fit a model from the ``gram`` and ``n`` columns. Empty input gives a uniform model."""
        ngrams, inverse = np.unique(
            counts["gram"].to_numpy().astype(np.uint64), return_inverse=True
        )
        n = np.bincount(inverse, counts["n"].to_numpy(float))
        levels = []
        for order in range(ORDER, 0, -1):
            n_singletons = np.sum(n == 1) + 1
            n_doubletons = np.sum(n == 2) + 1
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            contexts, ctx_idx = np.unique(
                ngrams >> np.uint64(_BITS_PER_CHAR), return_inverse=True
            )
            totals = np.bincount(ctx_idx, n)
            n_distinct = np.bincount(ctx_idx)
            probs = _SortedHashLookup(ngrams, (n - discount) / totals[ctx_idx])
            levels.append(
                (probs, _SortedHashLookup(contexts, discount * n_distinct / totals))
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, n = np.unique(
                _ngram_suffixes(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(reversed(levels)))

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in nats, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-_BITS_PER_CHAR)
        for order, (probs, backoff_weights) in enumerate(self.levels, 1):
            suffixes = _ngram_suffixes(ngrams, order)
            backoff = backoff_weights.get(suffixes >> np.uint64(_BITS_PER_CHAR), 1.0)
            probability = probs.get(suffixes, 0.0) + backoff * probability
        return -np.log(probability)


def _unique_block_ngrams(chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and inverse indices of the chunks, each followed by a space."""
    encoded = pa.array(ngram_hashes(" ".join([*chunks, ""]))).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def cross_entropies(
    models: Sequence[CharModel], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy per model (nats/character) and scored character count."""
    totals = np.zeros((len(models) + 1, len(texts)))
    for text_indices, chunks in text_blocks(texts, _BLOCK_CHARACTERS):
        ngrams, inverse = _unique_block_ngrams(chunks)
        starts = np.cumsum([0, *(len(chunk) + 1 for chunk in chunks[:-1])])
        is_scored = (ngrams != _BOUNDARY).astype(float)
        ngram_values = [
            is_scored,
            *(model.costs(ngrams) * is_scored for model in models),
        ]
        for total, values in zip(totals, ngram_values):
            np.add.at(
                total, text_indices, np.add.reduceat(values.take(inverse), starts)
            )
    return (totals[1:] / np.maximum(totals[0], 1)).T, totals[0]


def count_ngrams(df: DataFrame, keys: Sequence[str] = ()) -> pd.DataFrame:
    """Count the n-grams of all texts on the cluster and collect (keys, gram, n) rows to the driver.

    Like the models, the result scales with the number of distinct n-grams, not the corpus size.
    """

    def count_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = (
                batch.groupby(list(keys))["text"] if keys else [((), batch["text"])]
            )
            for key_values, texts in groups:
                for _, chunks in text_blocks(texts, _BLOCK_CHARACTERS):
                    ngrams, inverse = _unique_block_ngrams(chunks)
                    counts = {"gram": ngrams.view(np.int64), "n": np.bincount(inverse)}
                    yield pd.DataFrame({**dict(zip(keys, key_values)), **counts})

    schema = (
        StructType([df.schema[key] for key in keys])
        .add("gram", "long")
        .add("n", "long")
    )
    partial_df = df.select(*keys, sanitised_text().alias("text")).mapInPandas(
        count_partition, schema
    )
    ngrams_df = partial_df.where(col("gram") != _BOUNDARY)
    return (
        ngrams_df.groupBy(*keys, "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
