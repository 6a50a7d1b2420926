"""Segment text into vocabulary pieces with one Viterbi pass over an Aho-Corasick automaton.

At each position, the automaton follows its output links to find every piece that ends there, and
each match relaxes that position's best score.

For a unigram model, the result is the path with the highest total score. For a BPE model, the
result must match the output of the merge rules. That is the unique path on which every pair of
adjacent pieces is unchanged when re-encoded in isolation (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). The same pass finds it by disallowing all other transitions.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_CACHED_PAIRS = 2**18


class PieceLattice:
    """Segments text using piece ``scores``. Every input character must itself be a piece."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if is_bpe else score)
            )
        self._automaton.make_automaton()
        self._may_follow = (
            lru_cache(_CACHED_PAIRS)(self._stay_apart) if is_bpe else None
        )

    def segment(self, text: str) -> list[str]:
        best = [0.0] + [-math.inf] * len(text)
        last_piece = [""] * (len(text) + 1)
        may_follow = self._may_follow
        for position, (piece, length, score) in self._automaton.iter(text):
            end = position + 1
            total = best[end - length] + score
            if total > best[end] and (
                not may_follow or may_follow(last_piece[end - length], piece)
            ):
                best[end], last_piece[end] = total, piece
        pieces, end = [], len(text)
        while piece := last_piece[end]:
            pieces.append(piece)
            end -= len(piece)
        return pieces[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` reproduces the same pieces.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            merge_idx = scores.index(max(scores))
            if scores[merge_idx] == -math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])
