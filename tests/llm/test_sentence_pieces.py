"""Tests for SentencePiece encoding and round-trip decoding against the reference library."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quotegauge.llm import parameters, queries
from quotegauge.llm.piece_lattice import PieceLattice
from quotegauge.llm.sentence_pieces import PieceTokenizer
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    read_recorded_rows,
    make_df,
)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.from_file(
        parameters.tokenizer_file(parameters.SENTENCE_PIECE_FILE)
    )


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(model_proto=tokenizer.model_bytes)


def test_token_ids_match_reference_on_recorded_documents(spark, recording, library):
    texts = dict(read_recorded_rows(recording, "documents", "doc_id", "text"))
    result = queries.sentence_piece_ids(spark, recording).toArrow().to_pylist()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["ids"] for row in result} == expected
    assert all(row["round_trip"] for row in result)


def test_token_ids_match_reference_on_edge_case_rows(spark, tokenizer, library):
    rng = random.Random(0)
    fragments = [
        *"aeinst.-=*\n\t0é梦\U0001f9ff▁",
        " ",
        " " * 7,
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "лав",
    ]
    random_rows = [(0, "".join(rng.choices(fragments, k=40))) for _ in range(500)]
    repeated_char_rows = [
        (0, char * n) for char in " a-" for n in (*range(1, 40), 20_001)
    ]
    rows = make_edge_case_documents() + random_rows + repeated_char_rows
    docs_df = add_clashing_columns(make_documents_df(spark, rows), "ids", "decoded")
    result = tokenizer.decode(tokenizer.encode(docs_df)).toArrow()
    assert count_row_occurrences(result, "doc_id", "text") == Counter(rows)
    for row in result.select(["text", "ids", "decoded"]).to_pylist():
        assert row["ids"] == library.encode(row["text"] or "")
        assert (
            row["decoded"]
            == library.decode(row["ids"])
            == (row["text"] or "").replace("▁", " ")
        )
    assert_clashing_columns_preserved(result)


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer, library):
    word_id, invalid_byte_id = library.piece_to_id(["▁word", "<0xFF>"])
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, 2], "word"),
        ([word_id, invalid_byte_id], "word�"),
    ]
    cases += [
        ([word_id, unknown_id], "word ⁇ ") for unknown_id in (0, None, -1, 10**6, 2**40)
    ]
    cases_df = make_df(spark, cases, ids=pa.list_(pa.int64()), expected="string")
    assert tokenizer.decode(cases_df).filter("decoded = expected").count() == len(cases)


def test_unigram_model_finds_optimal_segmentation():
    rng = random.Random(0)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(14)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}

    def compute_best_score(text: str) -> float:
        prefixes = filter(text.startswith, scores)
        return max(
            (
                scores[prefix] + compute_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for text in ("".join(rng.choices("ab", k=10)) for _ in range(50)):
        segmentation = PieceLattice(scores, is_bpe=False).segment(text)
        assert "".join(segmentation) == text
        assert sum(map(scores.get, segmentation)) == pytest.approx(
            compute_best_score(text)
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.round_trip(make_documents_df(spark, [])).isEmpty()
