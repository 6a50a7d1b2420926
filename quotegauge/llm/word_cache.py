"""Tokenize each distinct word once, and encode texts from the cached token ids."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from quotegauge.llm.arrays import flatten_bytes, split_bytes

_CAPACITY_BYTES = 128 * 2**20
# Python's memory overhead for a dict entry and its key and value objects, excluding their contents.
_ENTRY_BYTES = 130


class WordCache:
    """Caches a tokenizer whose output is unchanged by splitting texts where ``can_cut`` allows.

    ``can_cut[a, b]`` is true if a split is allowed between bytes a and b. ``encode_words`` returns
    each word's token ids as packed 32-bit integers. Common words appear early, so entries are
    neither added nor evicted once the cache is full.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Sequence[bytes]], can_cut: np.ndarray
    ):
        self._encode_words = encode_words
        self._can_cut_pair = can_cut.T.ravel()
        self._known: dict[bytes, bytes] = {}
        self._room = _CAPACITY_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            is_boundary[1:-1] = self._can_cut_pair[pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_bytes(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_pandas().tolist()), pa.large_binary()
        )
        ids, word_offsets = flatten_bytes(encoded.take(words.indices))
        return (
            ids.view(np.int32),
            np.diff(word_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            misses, self._encode_words([words[i].decode() for i in misses])
        ):
            encoded[i] = ids
            if self._room > 0:
                self._known[words[i]] = ids
                self._room -= _ENTRY_BYTES + len(words[i]) + len(ids)
        return encoded
