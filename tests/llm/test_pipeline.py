"""End-to-end and per-stage tests for the corpus pipeline. The password is fake."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotegauge.llm import parameters
from quotegauge.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    add_clashing_columns,
    make_edge_case_documents,
    prose,
    make_df,
)

DOCUMENT_COLUMN_TYPES = dict(
    zip(DOCUMENT_COLUMNS, ("int64", "string", "string", "string", "int64"))
)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = {
        doc_id: prose(doc_id, 80, "aa" if doc_id % 2 else "bb") for doc_id in range(60)
    }
    clean_texts[60] = prose(60, 3_000, "bb")
    dirty_texts = {
        101: "Совсем другой язык, которого здесь никто не знает",
        103: None,
        105: clean_texts[1] + "\n" + prose(105),
        107: clean_texts[60] + " zu",
        109: prose(109) + " password=made-up-1",
    }
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "web", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in dirty_texts.items()]
    make_df(spark, rows + rows[:1], **DOCUMENT_COLUMN_TYPES).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(parameters.tokenizer_file(parameters.BYTE_PAIR_FILE))
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded_texts == clean_texts | {
        105: prose(105),
        109: prose(109) + " [REDACTED]",
    }


@pytest.mark.parametrize(
    ("name", "n_documents"),
    {
        "language_id": 12,
        "line_dedup": 16,
        "simhash_near_dedup": 9,
        "secret_scan": 16,
    }.items(),
)
def test_stage_handles_edge_case_rows_and_returns_document_schema(
    spark, name, n_documents
):
    docs_df = add_clashing_columns(
        make_df(
            spark,
            [(*row, None, None, None) for row in make_edge_case_documents()],
            **DOCUMENT_COLUMN_TYPES,
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "").toArrow()
    assert {
        field.name: str(field.type) for field in result.schema
    } == DOCUMENT_COLUMN_TYPES
    assert len(result) == n_documents


def test_packs_all_edge_case_rows(spark):
    docs_df = add_clashing_columns(
        make_df(
            spark,
            [(*row, None, None, None) for row in make_edge_case_documents()],
            **DOCUMENT_COLUMN_TYPES,
        )
    )
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").filter("start = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row[0] for row in make_edge_case_documents()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], **DOCUMENT_COLUMN_TYPES).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
