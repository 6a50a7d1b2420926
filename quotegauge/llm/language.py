"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotegauge.llm.char_model import CharModel, count_ngrams, cross_entropies
from quotegauge.llm.frames import uniform_hash, sample_per_label
from quotegauge.llm.tasks import WorkerLocal, with_python_columns
from quotegauge.session import truncate_lineage

UNDETERMINED = "und"

_CALIBRATION_FRACTION = 0.25
_SHARPNESS_GRID = np.geomspace(0.25, 16, 13)
# Three standard deviations, expressed in median absolute deviations.
_ALLOWED_DEVIATIONS = 4.45


@dataclass(frozen=True)
class Calibration:
    """Parameters for converting cross-entropies to probabilities.

    An extra "unknown" class is scored alongside the languages. Its cross-entropy is the best
    language's rejection threshold in ``limits``, plus a noise margin (``allowance``) that shrinks
    with text length.
    """

    limits: np.ndarray
    allowance: float = 0.0
    sharpness: float = 1.0

    def probabilities(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return probabilities with one column per language and a final one for "unknown"."""
        sqrt_lengths = np.sqrt(np.maximum(lengths, 1))
        threshold = (
            self.limits[entropies.argmin(axis=1)] + self.allowance / sqrt_lengths
        )
        class_entropies = np.column_stack([entropies, threshold])
        deltas = class_entropies - class_entropies.min(axis=1, keepdims=True)
        weights = np.exp(-self.sharpness * sqrt_lengths[:, None] * deltas)
        return weights / weights.sum(axis=1, keepdims=True)

    @classmethod
    def fit(
        cls, scores: pd.DataFrame, languages: Sequence[str], leniency: float
    ) -> "Calibration":
        """Calibrate on held-out texts. Languages without any get no rejection threshold."""
        limits = np.full(len(languages), np.inf)
        if scores.empty:
            return cls(limits)
        entropies = np.stack(scores["entropies"])
        lengths = scores["length"].to_numpy()
        labels = pd.Index(languages).get_indexer(scores["label"])
        rows = np.arange(len(scores))
        forward = entropies[rows, labels]
        backward = np.stack(scores["backwards"])[rows, labels]
        medians = np.zeros(len(languages))
        for label in np.unique(labels):
            mask = labels == label
            medians[label] = np.median(forward[mask])
            limits[label] = medians[label] + leniency * np.median(
                abs(backward - forward)[mask]
            )
        deviation = np.median(abs(forward - medians[labels]) * np.sqrt(lengths))
        baseline = cls(limits, _ALLOWED_DEVIATIONS * float(deviation))

        def mean_squared_error(calibration: Calibration) -> float:
            return np.mean(
                (1 - calibration.probabilities(entropies, lengths)[rows, labels]) ** 2
            )

        candidates = [replace(baseline, sharpness=value) for value in _SHARPNESS_GRID]
        return min(candidates, key=mean_squared_error)


def _fit_models(
    counts: pd.DataFrame, languages: Sequence[str]
) -> tuple[CharModel, ...]:
    indices = counts.groupby("label").indices
    return tuple(
        CharModel.fit(counts.iloc[indices.get(language, [])]) for language in languages
    )


def _score_calibration_sample(
    held_out: DataFrame, models: Sequence[CharModel]
) -> pd.DataFrame:
    """Score held-out texts both as written and reversed.

    Reversed text simulates an unknown language that uses the same alphabet.
    """
    worker_models = WorkerLocal(held_out.sparkSession, lambda: models)

    def score_batch(column: pa.Array) -> list:
        texts = column.to_pylist()
        entropies, lengths = cross_entropies(worker_models.get(), texts)
        backward_entropies, _ = cross_entropies(
            worker_models.get(), [text[::-1] for text in texts]
        )
        return [list(entropies), list(backward_entropies), lengths]

    output_schema = "entropies array<double>, backwards array<double>, length double"
    scored = with_python_columns(held_out, output_schema, score_batch).where(
        col("length") > 0
    )
    return scored.drop("text").toArrow().to_pandas()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a Kneser-Ney character model per language and calibrated scores."""

    languages: tuple[str, ...]
    models: tuple[CharModel, ...]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = 2_000,
        leniency: float = 0.75,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, ignoring rows where either is null.

        Samples about ``sample_size`` distinct texts per language to bound the model size, and
        raises an error if there are more than ``max_languages`` languages. A quarter of the texts
        is initially held out to set each rejection threshold: ``leniency`` interpolates between
        the cross-entropy of a language's own texts and that of the same texts reversed.
        """
        examples = docs.select(col("lang").cast("string").alias("label"), "text")
        sample, _ = sample_per_label(examples, "text", sample_size, max_languages)
        is_held_out = uniform_hash("label", "text") < _CALIBRATION_FRACTION
        sample = truncate_lineage(sample.withColumn("held_out", is_held_out))
        counts = count_ngrams(sample, ["label", "held_out"])
        languages = tuple(sorted(counts["label"].unique()))
        scores = _score_calibration_sample(
            sample.where("held_out"),
            _fit_models(counts[~counts["held_out"]], languages),
        )
        calibration = Calibration.fit(scores, languages, leniency)
        return cls(languages, _fit_models(counts, languages), calibration)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``lang_score``, and ``rejected``; only text is read.

        ``lang_pred`` is the language with the lowest per-character cross-entropy, with ties broken
        by name. ``rejected`` is true if even that language exceeds the rejection threshold. Texts
        that are null or have no letters get ``und`` with score 0 and are rejected. If no language
        was trained, all other texts also get ``und`` with score 0, but are not rejected.
        """
        model = WorkerLocal(docs.sparkSession, lambda: self)
        output_schema = "lang_pred string, lang_score double, rejected boolean"
        return with_python_columns(
            docs, output_schema, lambda texts: model.get()._predict(texts)
        )

    def _predict(self, column: pa.Array) -> list:
        texts = column.to_pylist()
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letter]
        entropies, lengths = cross_entropies(self.models, texts)
        probabilities = self.calibration.probabilities(entropies, lengths)
        best_idx = entropies.argmin(axis=1)
        score = probabilities[np.arange(len(texts)), best_idx]
        predictions = np.where(
            has_letter, np.array(self.languages, object)[best_idx], UNDETERMINED
        )
        return [
            predictions,
            score * has_letter,
            ~has_letter | (probabilities[:, -1] > score),
        ]
