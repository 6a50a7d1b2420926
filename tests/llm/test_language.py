"""Tests for character n-gram models and for language identification on held-out texts."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quotegauge.llm import char_model, queries
from quotegauge.llm.char_model import CharModel, cross_entropies, ngram_hashes
from quotegauge.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_recorded_rows,
    make_df,
)


def fit_char_model(text: str) -> CharModel:
    return CharModel.fit(
        pd.DataFrame({"gram": ngram_hashes(text + " ").view(np.int64), "n": 1})
    )


def extract_ngrams(text: str) -> list[str]:
    return [
        f"   {word} "[i : i + 4] for word in text.split() for i in range(len(word) + 1)
    ]


def kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (discounted_count + discount * len(context_counts) * lower_order_prob) / sum(
        context_counts
    )


def test_cross_entropy_matches_kneser_ney_reference():
    training_text = prose(0, 80)
    text = prose(1, 8) + " äxy"
    costs = [
        -math.log(kneser_ney(Counter(extract_ngrams(training_text)), ngram))
        for ngram in extract_ngrams(text)
    ]
    entropies, lengths = cross_entropies(
        [fit_char_model(training_text)], ["", text.upper() + "!!"]
    )
    assert (entropies[1, 0], lengths.tolist()) == (
        pytest.approx(np.mean(costs)),
        [0, len(costs)],
    )


@pytest.mark.parametrize("context", ["ing", "t", "xyz", " "])
def test_next_character_probabilities_sum_to_one(context):
    ngrams = ngram_hashes(context)[-1] << np.uint64(16) | np.arange(
        2**16, dtype=np.uint64
    )
    assert np.exp(-fit_char_model(prose(0)).costs(ngrams)).sum() == pytest.approx(1)


def test_scores_are_independent_of_block_size(monkeypatch):
    models = [fit_char_model(prose(0))]
    texts = [prose(1, 500), "", prose(2, 3), "x" * 300]
    expected, _ = cross_entropies(models, texts)
    monkeypatch.setattr(char_model, "_BLOCK_CHARACTERS", 50)
    assert cross_entropies(models, texts)[0] == pytest.approx(expected)


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, prose(seed, 5 + seed, lang))
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    edge_case_rows = [
        (None, prose(0, language="cc")),
        ("aa", None),
        ("wordless", "123"),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        add_clashing_columns(make_labelled_df(spark, rows + edge_case_rows)),
        sample_size=60,
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rows = [
        (lang, prose(-n, n, lang)) for lang in ("aa", "bb", "cc") for n in range(4, 60)
    ]
    predictions = identifier.identify(
        make_labelled_df(spark, [*rows, ("cc", "Совсем другой язык")])
    ).collect()
    assert identifier.languages == ("aa", "bb")
    assert all(
        row.rejected == (row.lang == "cc") == (row.lang_score < 0.5)
        for row in predictions
    )
    assert all(row.lang_pred == row.lang for row in predictions if not row.rejected)


def test_prediction_uses_full_text(spark, identifier):
    docs_df = make_documents_df(
        spark, [(1, prose(0, 2_000) + " " + prose(0, 20_000, "bb"))]
    )
    assert identifier.identify(docs_df).first().lang_pred == "bb"


def test_handles_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_documents(), (11, "12 + 34")]
    result = identifier.identify(
        add_clashing_columns(make_documents_df(spark, rows), "rejected")
    ).toArrow()
    prediction_counts = count_row_occurrences(
        result, "lang_pred", "lang_score", "rejected"
    )
    assert (prediction_counts["und", 0.0, True], prediction_counts.total()) == (
        5,
        len(rows),
    )
    assert count_row_occurrences(result, "lang_pred", "rejected")["aa", False] >= 10
    assert_clashing_columns_preserved(result)


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_labelled_df(spark, [("zz", prose(0)), ("yy", prose(0))])
    assert count_row_occurrences(
        LanguageIdentifier.fit(docs_df).identify(docs_df), "lang_pred"
    ) == {("yy",): 2}


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained = LanguageIdentifier.fit(make_labelled_df(spark, []))
    result_df = untrained.identify(
        make_documents_df(spark, [(1, "word"), (2, None)])
    ).drop("text")
    assert count_row_occurrences(result_df) == Counter(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )
    assert untrained.identify(make_documents_df(spark, [])).isEmpty()


def test_accuracy_on_held_out_recorded_documents(spark, recording):
    ground_truth = dict(read_recorded_rows(recording, "documents", "doc_id", "lang"))
    held_out = (
        queries.language_predictions(spark, recording).where("held_out").collect()
    )
    assert len(held_out) > len(ground_truth) / 5
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02
