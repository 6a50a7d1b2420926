"""Byte-level BPE encoding with a ``tokenizers`` model, tokenizing only the distinct words."""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotegauge.llm.arrays import split_bytes
from quotegauge.llm.word_cache import WordCache

_WORDS_PER_CALL = 256
_MAX_WHITESPACE_CODE_POINT = 0x3000


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if splitting a text at word boundaries could change its token IDs."""
    config = json.loads(tokenizer_json)
    splitter = config.get("pre_tokenizer") or {}
    is_split_safe = splitter.get("use_regex", True) and not splitter.get(
        "add_prefix_space"
    )
    if (
        config.get("normalizer")
        or splitter.get("type") != "ByteLevel"
        or not is_split_safe
    ):
        raise ValueError(
            "expected a byte-level tokenizer with no normalizer and no prefix space"
        )


def _can_cut(added_tokens: list[str]) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer always splits."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    whitespace = filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
    is_boundary[[character.encode()[-1] for character in whitespace], ord(" ")] = False
    non_letters = string.digits + string.punctuation + string.whitespace
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(non_letters.encode()))
    ] = True
    for token in map(str.encode, added_tokens):
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary


class BytePairEncoder:
    """Word-cached encoder whose IDs match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_text = {
            token_id: token.content for token_id, token in added_tokens.items()
        }
        # The vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_text)] = [
            len(token.encode()) for token in added_text.values()
        ]
        self._words = WordCache(self._encode_words, _can_cut(list(added_text.values())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        return self._words.encode(texts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            [encoding] = self._tokenizer.encode_batch_fast(
                [words[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, np.int32)
        word_offsets = np.cumsum([0, *(len(word.encode()) for word in words)])
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return split_bytes(ids.view(np.uint8), 4 * id_offsets).to_pandas().tolist()
