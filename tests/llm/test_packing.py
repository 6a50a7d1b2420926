"""Tests that sequence packing includes every token exactly once and groups similar documents."""

import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotegauge.llm import parameters, queries
from quotegauge.llm.byte_pairs import BytePairEncoder
from quotegauge.llm.hilbert import hilbert_keys
from quotegauge.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    SYLLABLES,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    prose,
    read_recorded_rows,
)


@pytest.fixture(scope="module")
def path():
    return parameters.tokenizer_file(parameters.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sort_and_assert_contiguous(pieces_df, sequence_length: int) -> list:
    """Return the sorted pieces, asserting that they fill consecutive sequences without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_cached_word_encoding_matches_full_text_encoding(path, ids_of):
    rng = random.Random(0)
    fragments = [*"as'.<1é \n\t\x1c\x85  梦", " ", "'ll", " the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3_000)
    ]
    ids, counts = BytePairEncoder(path.read_text("utf-8")).encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(ids_of, texts))


def test_packed_tokens_match_reference_on_recorded_documents(spark, recording, ids_of):
    rows = read_recorded_rows(recording, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: [*ids_of(text), 1] for doc_id, text in rows}
    packed_counts = Counter()
    for piece in sort_and_assert_contiguous(
        queries.packed_pieces(spark, recording), 2_048
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip_through_packing(spark, path, ids_of):
    rows, eos_id = make_edge_case_documents(), 70_000
    pieces_df = pack_documents(
        add_clashing_columns(make_documents_df(spark, rows), "ids", "offset"),
        path,
        eos_id,
        100,
    )
    sorted_pieces = sort_and_assert_contiguous(pieces_df, 100)
    unpacked = []
    for piece in sorted_pieces:
        prefix_ids = unpacked.pop()[1] if piece.start else ()
        unpacked.append(
            (piece.doc_id, (*prefix_ids, *np.frombuffer(piece.ids, "<u4").tolist()))
        )
    assert Counter(unpacked) == Counter(
        (doc_id, (*ids_of(text), eos_id)) for doc_id, text in rows
    )

    sequences = assemble_sequences(pieces_df, 9, 100).orderBy("sequence_id").collect()
    padding = np.full(100 - sequences[-1].n_tokens, 9, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(row.ids for row in sorted_pieces) + padding
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, path, as_if_large
):
    languages = list(SYLLABLES)
    docs_df = make_documents_df(
        spark,
        [(doc_id, prose(doc_id, 300, languages[doc_id % 3])) for doc_id in range(150)],
    )
    pieces_df = pack_documents(docs_df, path, 1)
    language_order = [
        piece.doc_id % 3 for piece in sort_and_assert_contiguous(pieces_df, 2_048)
    ]
    assert sum(a != b for a, b in pairwise(language_order)) < 20
    assert count_row_occurrences(
        pack_documents(docs_df.repartition(5), path, 1, range_tokens=500)
    ) == count_row_occurrences(pieces_df)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, []),
            parameters.tokenizer_file("word_bpe_49k.json"),
            1,
        )


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(make_documents_df(spark, []), path, 1).isEmpty()
