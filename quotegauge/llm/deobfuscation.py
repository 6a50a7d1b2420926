"""Restore obfuscated words such as ``1d10t``, ``i.d.i.o.t``, ``i d i o t`` or ``idiooot``.

Obfuscation is modelled as a noisy channel. The candidate decodings of each observed character form
a lattice, and Viterbi decoding finds the path with the lowest combined cost under the channel and
a character language model. Paths converge after a full context of unambiguous letters, so each
ambiguous span is decoded independently with the same result, and regular words add almost no cost.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from quotegauge.llm.arrays import to_code_points, map_characters, find_runs
from quotegauge.llm.char_model import ORDER, CharModel, ngram_hashes
from quotegauge.llm.tasks import text_blocks

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}

# Channel model costs: the surprisal, in nats, of each way of interpreting a character.
_LOOKALIKE_COST = 2.0
_DOUBLING_COST = 8.0
_STRETCHING_COST = 0.3
_SEPARATOR_COST = 1.0
_DIGIT_OR_SIGN_COST = 6.0
_PUNCTUATION_COST = 2.0

_SPACE, _MARK, _DIGIT_OR_SIGN, _LETTER = range(4)
_CONTEXT_LENGTH = ORDER - 1
_BLOCK_CHARACTERS = 2**18
_CACHE_ENTRIES = 2**17
_MAX_CACHED_LENGTH = 32


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _LETTER
    if character.isdigit() or character in "@$€":
        return _DIGIT_OR_SIGN
    return _SPACE if character.isspace() else _MARK


def candidate_decodings(word: str, position: int) -> Iterator[tuple[str, float]]:
    """Yield (decoding, cost) pairs for one character: a letter, a word boundary or a deletion."""
    char = word[position]
    prev_char = word[max(position - 1, 0) : position]
    char_type = _classify_char(char)
    if char_type == _LETTER:
        yield char, 0.0
    elif char_type == _DIGIT_OR_SIGN:
        yield " ", _PUNCTUATION_COST if prev_char.isdigit() else _DIGIT_OR_SIGN_COST
    else:
        yield " ", _PUNCTUATION_COST if char_type == _MARK else 0.0
        yield "", _SEPARATOR_COST + (_PUNCTUATION_COST if char_type == _MARK else 0.0)
    for letter in LOOKALIKES.get(char, ""):
        yield letter, _LOOKALIKE_COST
    if prev_char == char:
        is_elongated = char * 3 in word[max(position - 2, 0) : position + 2]
        yield "", _STRETCHING_COST if is_elongated else _DOUBLING_COST


def _ambiguous_mask(code_points: np.ndarray, char_types: np.ndarray) -> np.ndarray:
    """Flag characters with multiple decodings. The text must start and end with spaces."""
    is_space = char_types == _SPACE
    in_word = char_types >= _DIGIT_OR_SIGN
    is_isolated = ~is_space & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    between_isolated = is_space & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_spacing = between_isolated & (
        np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
    )
    is_inner_mark = (char_types == _MARK) & ~np.roll(is_space & ~is_spacing, -1)
    is_repeated = (char_types == _LETTER) & (code_points == np.roll(code_points, 1))
    return is_spacing | is_inner_mark | is_repeated | (char_types == _DIGIT_OR_SIGN)


class Deobfuscator:
    """Decodes obfuscated text with a character language model, caching decoded spans."""

    def __init__(self, model: CharModel):
        self._model = model
        self._cost = lru_cache(_CACHE_ENTRIES)(self._surprise)
        self._recall = lru_cache(_CACHE_ENTRIES)(self.decode)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return each text as deobfuscated lowercase words with at least one space around each."""
        restored = [[] for _ in texts]
        normalized = (unicodedata.normalize("NFKC", text).lower() for text in texts)
        for text_indices, chunks in text_blocks(normalized, _BLOCK_CHARACTERS):
            for text_idx, chunk in zip(text_indices, self._restore_block(chunks)):
                restored[text_idx].append(chunk)
        return [" ".join(["", *chunks, ""]) for chunks in restored]

    def decode(self, prefix: str, span: str, suffix: str) -> str:
        """Return the lowest-cost decoding of ``span`` between unambiguous letters of the same word.

        A ``prefix`` or ``suffix`` shorter than the context length marks the word's start or end.
        """
        paths = {prefix: (0.0, None)}
        word = prefix + span
        for position in range(len(prefix), len(word)):
            next_paths = {}
            for char, channel_cost in candidate_decodings(word, position):
                for context, (cost, backpointer) in paths.items():
                    state, lm_cost = self._follow(context, char)
                    total = cost + channel_cost + lm_cost
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = (
                            total,
                            (char, backpointer) if char else backpointer,
                        )
            paths = next_paths
        ending = suffix if len(suffix) == _CONTEXT_LENGTH else suffix + " "
        best = min(
            paths,
            key=lambda context: paths[context][0] + self._follow(context, ending)[1],
        )
        letters, backpointer = [], paths[best][1]
        while backpointer:
            char, backpointer = backpointer
            letters.append(char)
        return "".join(reversed(letters))

    def _surprise(self, ngram: str) -> float:
        return (
            0.0
            if ngram == " "
            else float(self._model.costs(ngram_hashes(ngram)[-1:])[0])
        )

    def _follow(self, context: str, characters: str) -> tuple[str, float]:
        cost = 0.0
        for character in characters:
            cost += self._cost(context + character)
            context = (
                "" if character == " " else (context + character)[-_CONTEXT_LENGTH:]
            )
        return context, cost

    def _restore_block(self, chunks: Sequence[str]) -> list[str]:
        text = "  ".join(["", *chunks, ""])
        code_points = to_code_points(text)
        char_types = map_characters(code_points, _classify_char, np.uint8)
        is_ambiguous = _ambiguous_mask(code_points, char_types)
        is_boundary = (char_types != _LETTER) & ~is_ambiguous
        masked = np.where(is_boundary, np.uint32(ord(" ")), code_points)
        masked[np.cumsum([len(chunk) + 2 for chunk in chunks])] = ord("\n")
        text = masked.tobytes().decode("utf-32-le")

        ambiguous = np.flatnonzero(is_ambiguous)
        boundaries = np.flatnonzero(is_boundary)
        word_idx = np.searchsorted(boundaries, ambiguous)
        is_start = (np.diff(ambiguous, prepend=0) > _CONTEXT_LENGTH) | (
            np.diff(word_idx, prepend=-1) > 0
        )
        first, counts = find_runs(is_start)
        starts = ambiguous[first]
        ends = ambiguous[first + counts - 1] + 1
        word_idx = word_idx[first]
        lefts = np.maximum(starts - _CONTEXT_LENGTH, boundaries[word_idx - 1] + 1)
        rights = np.minimum(ends + _CONTEXT_LENGTH, boundaries[word_idx])

        pieces, cursor = [], 0
        for left, start, end, right in zip(
            *(x.tolist() for x in (lefts, starts, ends, rights))
        ):
            decode = self._recall if end - start <= _MAX_CACHED_LENGTH else self.decode
            pieces += text[cursor:start], decode(
                text[left:start], text[start:end], text[end:right]
            )
            cursor = end
        return "".join([*pieces, text[cursor:]]).split("\n")[:-1]
