"""A noisy-OR classifier over cues: words and word prefixes that indicate a positive label.

Each matched cue has an independent probability of making the text positive. One unambiguous insult
is enough regardless of text length, and benign words don't accumulate into a false positive. A word
that also has benign uses can act as a cue only above a frequency threshold.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from quotegauge.llm.cue_sets import CueSets

# A stem (with a trailing space if it is a whole word) and the minimum fraction of a text's words
# that must start with it. A nonzero threshold also requires at least two matching words.
Cue = tuple[str, float]

_STEM_LENGTHS = range(3, 8)
_FREQUENCY_THRESHOLDS = (0.003, 0.01)
# Prior pseudocounts of texts in which a cue did and did not determine the label.
_PRIOR_HITS, _PRIOR_MISSES = 1.5, 0.5
_TOLERANCE = 1e-4


def _matching_cues(stem_counts: Counter, words: str) -> Iterator[Cue]:
    n_words = len(words.split()) if stem_counts.total() > len(stem_counts) else 0
    for stem, count in stem_counts.items():
        yield stem, 0.0
        if count > 1:
            yield from (
                (stem, freq)
                for freq in _FREQUENCY_THRESHOLDS
                if count >= freq * n_words
            )


def cues_in(words: str) -> Iterator[Cue]:
    """Extract all distinct cues from a text of space-separated words."""
    padded_words = [f"{word} " for word in words.split()]
    counts = Counter(padded_words)
    for length in _STEM_LENGTHS:
        counts.update([word[:length] for word in padded_words if len(word) > length])
    return _matching_cues(counts, words)


class CueMatcher:
    """Matches a fixed set of cues against a text. Each word must be surrounded by spaces."""

    def __init__(self, cues: Sequence[Cue]):
        self._position = {cue: position for position, cue in enumerate(cues)}
        self._automaton = ahocorasick.Automaton()
        for stem, _ in cues:
            self._automaton.add_word(f" {stem}", stem)
        self._automaton.make_automaton()

    def positions(self, words: str) -> list[int]:
        matches = self._automaton.iter(words) if self._position else ()
        matched_cues = _matching_cues(Counter(stem for _, stem in matches), words)
        return sorted(
            self._position[cue] for cue in matched_cues if cue in self._position
        )


def _log_likelihood(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    def x_log_x(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1))

    return x_log_x(positives) + x_log_x(negatives) - x_log_x(positives + negatives)


def _filter_matched_cues(selected: np.ndarray) -> Column:
    return F.filter("held", lambda cue: cue.isin(np.flatnonzero(selected).tolist()))


@dataclass(frozen=True)
class CueStatistics:
    """Occurrence statistics for the ``candidates`` in the training examples.

    For each candidate, ``n_tried`` is the number of cues evaluated at its frequency threshold, and
    ``positives`` and ``negatives`` count the texts that match it. ``matches`` has one row per
    positive text, with the indices of its matched candidates in ``held``.
    """

    candidates: Sequence[Cue]
    n_tried: np.ndarray
    matches: DataFrame
    positives: np.ndarray
    negatives: np.ndarray
    n_positive: int
    n_negative: int

    def learn(self) -> tuple[dict[Cue, float], float]:
        """Fit each cue's probability and the base rate for texts that match no cue.

        Cues with a low fitted strength are dropped, since they only co-occur with stronger cues.
        """
        selected = self._select()
        cue_sets = CueSets(
            self.matches.select(_filter_matched_cues(selected).alias("held"))
        )
        selected = self._strengths(cue_sets, selected)[0] > 0.5
        strengths, base_rate = self._strengths(cue_sets, selected)
        selected_cues = [self.candidates[i] for i in np.flatnonzero(selected)]
        return dict(zip(selected_cues, strengths[selected].tolist())), base_rate

    def _select(self) -> np.ndarray:
        """Return a mask of the selected candidates, breaking ties by candidate order.

        Statistically significant candidates are selected first, keeping only the best when one stem
        is a prefix of another. The most informative cue for the still unmatched positive texts is
        then added greedily until none exceeds the gain threshold.
        """
        penalty = np.log1p(self.n_tried)
        selected = np.zeros(len(penalty), bool)
        stems = set()
        prefixes = set()
        gains = self._gains(self.positives, self.n_positive)
        for i in sorted(
            np.flatnonzero(gains > 1.25 * penalty), key=lambda i: -gains[i]
        ):
            stem, _ = self.candidates[i]
            stem_prefixes = {stem[: length + 1] for length in range(len(stem))}
            if stem not in prefixes and stems.isdisjoint(stem_prefixes):
                selected[i] = True
                stems.add(stem)
                prefixes |= stem_prefixes
        unmatched = CueSets(
            self.matches.filter(size(_filter_matched_cues(selected)) == 0)
        )
        while len(selected):
            net_gains = (
                self._gains(*unmatched.totals(selected, np.logical_not))
                - 0.75 * penalty
            )
            if net_gains.max() <= 0:
                break
            selected[net_gains.argmax()] = True
        return selected

    def _strengths(
        self, cue_sets: CueSets, selected: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return cue probabilities fitted by expectation maximisation, and the base rate."""
        _, n_unmatched = cue_sets.totals(selected, np.logical_not)
        base_rate = (n_unmatched + _PRIOR_MISSES) / (
            self.n_positive + self.n_negative + 2
        )
        support = self.positives + self.negatives

        def inverse_probability(log_all_miss: np.ndarray) -> np.ndarray:
            return 1 / (1 - (1 - base_rate) * np.exp(log_all_miss))

        strengths, delta = 0.5 * selected, 1.0
        while delta > _TOLERANCE:
            soft_hits = (
                strengths
                * cue_sets.totals(np.log1p(-strengths), inverse_probability)[0]
            )
            updated = (
                selected
                * (soft_hits + _PRIOR_HITS)
                / (support + _PRIOR_HITS + _PRIOR_MISSES)
            )
            strengths, delta = updated, abs(updated - strengths).max(initial=0)
        return strengths, base_rate

    def _gains(self, positives: np.ndarray, n_positive: float) -> np.ndarray:
        """Return each candidate's log-likelihood gain on ``n_positive`` texts vs. all negatives."""
        gains = (
            _log_likelihood(positives, self.negatives)
            + _log_likelihood(n_positive - positives, self.n_negative - self.negatives)
            - _log_likelihood(n_positive, self.n_negative)
        )
        return np.where(positives > self.negatives, gains, 0.0)
