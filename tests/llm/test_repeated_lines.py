"""Tests for line deduplication against a SQL reference and hand-written cases."""

import re
from collections import Counter

from quotegauge.llm import queries
from quotegauge.llm.repeated_lines import drop_repeated_lines
from tests.comparison import run_sql
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
)


def test_line_dedup_matches_sql_on_recorded_documents(spark, recording, as_if_large):
    expected = run_sql(queries.KEPT_LINES_SQL, recording)
    assert max(expected["n_dropped"].to_pylist()) > 0
    assert count_row_occurrences(
        queries.line_dedup(spark, recording)
    ) == count_row_occurrences(expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "Shared line\nshared line\nnine char\nÉcole élève", None, 4, 0),
        (
            2,
            "\x0b SHARED LINE\r\nnine char\n\nécole élève",
            "nine char\n\nécole élève",
            4,
            1,
        ),
        (3, "shared line", "", 1, 1),
        (3, "shared line", "", 1, 1),
        (3, "its own line\nShared Line\n", "its own line\n", 3, 1),
        (3, "its own line", None, 1, 0),
        (4, " shared line\nÉCOLE éLèVE", " shared line", 2, 1),
        (None, "shared line\nwithout an id", None, 2, 0),
        (5, "without an id", None, 1, 0),
        (6, "", "", 1, 0),
        (7, None, "", 1, 0),
    ]
    docs_df = add_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases]), "n_lines", "n_dropped"
    )
    result = drop_repeated_lines(docs_df).toArrow()
    expected = [
        (doc_id, text if deduped_text is None else deduped_text, *counts)
        for doc_id, text, deduped_text, *counts in cases
    ]
    assert count_row_occurrences(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(expected)
    assert_clashing_columns_preserved(result)


def test_threshold_uses_document_frequency(spark):
    rows = [(1, "twice\ntwice\nthrice"), (2, "twice\nthrice"), (3, "thrice")]
    result_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_documents=3, min_length=1
    )
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(
        [rows[0], (2, "twice"), (3, "")]
    )


def test_handles_document_with_many_lines(spark):
    lines = [f"line number {number}" for number in range(100_000)]
    docs_df = make_documents_df(
        spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    )
    assert drop_repeated_lines(docs_df).where("doc_id = 2").first().text == "\n".join(
        lines[1::2]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, recording, capsys
):
    queries.line_dedup(spark, recording).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
