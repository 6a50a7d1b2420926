"""Tests for deobfuscation and toxicity scoring. The insults are synthetic test data."""

from collections import Counter
from itertools import product

import pytest

from quotegauge.llm import queries
from quotegauge.llm.char_model import cross_entropies, ngram_hashes
from quotegauge.llm.deobfuscation import Deobfuscator, candidate_decodings
from quotegauge.llm.toxicity import ToxicityModel
from quotegauge.session import MAX_TASK_GROUP_ROWS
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

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_SPELLINGS = {
    "1d10t": "idiot",
    "!d!ot!": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t": "idiot",
    "idiooooot": "idiot",
    "ｉｄｉｏｔ": "idiot",
    "$ t u p 1 d": "stupid",
    "st*pid": "stupid",
    "stu-pid": "stupid",
    "stu​pid": "stupid",
    "l0000s3r": "loser",
    "1oser": "loser",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
}


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [prose(seed) for seed in range(200)]
    toxic_texts = [
        f"{prose(-seed, 30)} {INSULTS[seed % 4]} {prose(seed + 500)}"
        for seed in range(1, 61)
    ]
    near_duplicates = [
        f"{prose(900)} bystander idiot {prose(seed, 1)}" for seed in range(40)
    ]
    docs = [
        *enumerate(clean_texts + toxic_texts + near_duplicates),
        (None, "idiot"),
        (300, None),
        (301, "idiot"),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(301)]
    labels += [(301, None), (None, 0), (0, 0)]
    return ToxicityModel.fit(
        add_clashing_columns(make_documents_df(spark, docs)),
        add_clashing_columns(make_labels_df(spark, labels)),
    )


def test_obfuscated_insults_are_restored_and_flagged(spark, model):
    docs_df = make_documents_df(
        spark,
        enumerate(f"thing {obfuscated} ouble" for obfuscated in OBFUSCATED_SPELLINGS),
    )
    result = model.score(model.restore(docs_df)).orderBy("doc_id").collect()
    assert [row.restored for row in result] == [
        f"thing {word} ouble" for word in OBFUSCATED_SPELLINGS.values()
    ]
    assert min(row.toxicity for row in result) >= 0.7


def test_clean_texts_are_not_flagged(spark, model):
    separators = [" ", "!! ", "$$$ ", " | "]
    texts = [
        prose(seed).replace(" ", separator) for seed, separator in enumerate(separators)
    ]
    docs_df = make_documents_df(
        spark, enumerate([*texts, "call 555-0100 in 2024", "a bystander"])
    )
    assert model.score(docs_df).filter("toxicity > 0.1").isEmpty()


@pytest.mark.parametrize(
    "word", ["1d1", "th1n6", "e.r-on", "shhh3d", "ou8le$", "4n1ngth3r"]
)
def test_decoding_finds_minimum_cost_path(model, word):
    paths = list(product(*[candidate_decodings(word, i) for i in range(len(word))]))
    candidates = ["".join(decoded for decoded, _ in path) for path in paths]
    entropies, lengths = cross_entropies([model.characters], candidates)
    costs = entropies[:, 0] * lengths + [
        sum(cost for _, cost in path) for path in paths
    ]
    [restored] = Deobfuscator(model.characters).restore([word])
    assert restored.split() == candidates[costs.argmin()].split()


def test_ambiguous_word_is_flagged_only_at_high_term_frequency(spark):
    def make_text(seed: int) -> str:
        return prose(seed, 100) + " trash" * (4 if seed % 5 == 0 else seed % 2)

    labels_df = make_labels_df(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(100)]
    )
    docs_df = make_documents_df(spark, [(seed, make_text(seed)) for seed in range(120)])
    flagged_df = (
        ToxicityModel.fit(docs_df, labels_df).score(docs_df).filter("toxicity >= 0.7")
    )
    assert count_row_occurrences(flagged_df, "doc_id") == Counter(zip(range(0, 120, 5)))


def test_rows_with_same_id_count_as_one_training_example(spark):
    duplicate_id_rows = [(0, f"{prose(-seed)} bystander") for seed in range(1, 200)]
    docs_df = make_documents_df(
        spark, [*duplicate_id_rows, *((seed, prose(seed)) for seed in range(1, 100))]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id == 0)) for doc_id in range(100)]
    )
    assert not ToxicityModel.fit(docs_df, labels_df).cues


def test_fit_uses_all_labelled_documents(spark):
    rare_words = ["".join(letters) for letters in product("qxz", "jkv", "qxz")]
    toxic_texts = [f"{prose(-seed, 6)} idiot" for seed in range(1, 12_000)]
    toxic_texts += [
        f"{word} {prose(seed, 2)}" for seed, word in enumerate(rare_words * 2)
    ]
    clean_texts = [prose(seed, 6) for seed in range(12_000)]
    docs_df = make_documents_df(spark, enumerate(toxic_texts + clean_texts))
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ],
    )
    fitted_model = ToxicityModel.fit(docs_df, labels_df)
    ngram_table, _ = fitted_model.characters.levels[-1]
    assert all(
        ngram_table.get(ngram_hashes(f"{word} "), 0.0).all() for word in rare_words
    )
    flagged_df = fitted_model.score(
        make_documents_df(spark, enumerate(rare_words))
    ).filter("toxicity >= 0.7")
    assert flagged_df.count() == len(rare_words)


def test_distributed_and_local_aggregation_produce_same_model(
    spark, as_if_large, configure
):
    toxic_texts = [f"{prose(-seed, 20)} {INSULTS[seed % 3]}" for seed in range(1, 31)]
    toxic_texts += [f"{prose(-seed, 20)} idiot loser" for seed in range(31, 34)]
    toxic_texts += [f"{prose(-seed, 20)} worthless" for seed in range(34, 36)]
    docs_df = make_documents_df(
        spark, enumerate([*toxic_texts, *map(prose, range(200))])
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts) + 200)
        ],
    )
    local_model = ToxicityModel.fit(docs_df, labels_df)
    configure(MAX_TASK_GROUP_ROWS.key, 0)
    distributed_model = ToxicityModel.fit(docs_df, labels_df)
    assert {stem.strip() for stem, _ in distributed_model.cues} == set(INSULTS)
    assert (distributed_model.cues, distributed_model.base_rate) == (
        pytest.approx(local_model.cues),
        local_model.base_rate,
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_documents(),
        (11, prose(8, 100_000) + " l0ser"),
        (12, "1" * 5_000 + "a" * 50_000),
    ]
    result = model.score(
        add_clashing_columns(make_documents_df(spark, rows), "toxicity")
    ).toArrow()
    scores = count_row_occurrences(result, "doc_id", "toxicity").elements()
    flags = Counter(
        (doc_id, score != pytest.approx(model.base_rate)) for doc_id, score in scores
    )
    assert flags == Counter((doc_id, doc_id == 11) for doc_id, _ in rows)
    assert_clashing_columns_preserved(result)


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_model_with_insufficient_labels_flags_no_documents(spark, marks):
    docs_df = make_documents_df(spark, [(1, prose(1)), (2, None)])
    untrained = ToxicityModel.fit(docs_df, make_labels_df(spark, marks))
    assert untrained.score(docs_df).filter("toxicity BETWEEN 0 AND 0.5").count() == 2
    assert untrained.score(make_documents_df(spark, [])).isEmpty()


def test_f1_score_on_held_out_recorded_documents(spark, recording):
    ground_truth = dict(read_recorded_rows(recording, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, recording).filter("held_out").collect()
    confusion = Counter(
        (ground_truth[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in ground_truth
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )
