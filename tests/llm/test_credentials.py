"""Tests for credential detection and redaction. All keys, passwords and hosts are fake."""

from collections import Counter
from hashlib import sha256

from quotegauge.llm import queries
from quotegauge.llm.credentials import find_secrets, redact_secrets
from tests.llm import plain
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    count_row_occurrences,
    add_clashing_columns,
    make_documents_df,
    make_edge_case_documents,
    read_recorded_rows,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "madeUP/key" * 4
FAKE_HEX_TOKEN = "0123abcd" * 3

# Maps each input text to the expected secret kinds.
CASES = {
    f"😀 {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}": ["access"],
    f"{FAKE_HEX_TOKEN} {FAKE_HEX_TOKEN[:-1]} {FAKE_HEX_TOKEN.upper()}": ["hex"],
    f'"API_Key" : "{FAKE_HEX_TOKEN}"': ["assign", "hex"],
    "token=short, toKen=notascii": [],
    FAKE_OPAQUE_TOKEN: [],
    f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    f"{FAKE_ACCESS_KEY}\v{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    f"{FAKE_OPAQUE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": ["opaque", "access"],
    f"{FAKE_OPAQUE_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}": ["access"],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": ["access"],
    f"{FAKE_OPAQUE_TOKEN}\r\n\r\n{FAKE_ACCESS_KEY}": ["access"],
    "[one]\nuser=ann\n[two]\npwd=x!z": [],
    "[one]\nuser=ann\npwd=x!z\nhost=db.example.com": [
        "identifier",
        "passphrase",
        "endpoint",
    ],
    "user: ann, see https://example.com/page at 12:30": [],
    "db_user=ann password=madeup1": ["identifier", "assign"],
    "postgres://ann:made-up@db.example.com/sales": [
        "identifier",
        "passphrase",
        "endpoint",
    ],
    "https://example.com/" + "a/path/of/many/parts/" * 3: [],
    "write to mailto:ann@example.com or see https://example.com": [],
    f"pwd=x!z {FAKE_OPAQUE_TOKEN}": [],
}


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    result = find_secrets(make_documents_df(spark, enumerate(CASES))).collect()
    assert {row.text: [span.kind for span in row.secrets] for row in result} == CASES
    for row in result:
        assert set(plain.find_strong_secrets(row.text)) <= set(map(tuple, row.secrets))


def test_secret_spans_match_reference_on_recorded_documents(spark, recording):
    expected = Counter()
    for doc_id, text in read_recorded_rows(recording, "documents", "doc_id", "text"):
        spans = plain.find_strong_secrets(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        ] += 1
    assert any(row[1] for row in expected)
    assert (
        count_row_occurrences(queries.secret_spans(spark, recording).drop("spans"))
        == expected
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    redacted_df = redact_secrets(
        make_documents_df(
            spark, enumerate([f"é token={FAKE_HEX_TOKEN}x, {FAKE_ACCESS_KEY}.", *CASES])
        )
    )
    assert redacted_df.filter("doc_id = 0").first()[1:] == (
        "é [REDACTED], [REDACTED].",
        3,
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_handles_document_with_many_matches(spark):
    result_df = find_secrets(
        make_documents_df(spark, [(1, "user=ann pwd=x!z " * 50_000)])
    )
    assert result_df.selectExpr("size(secrets)").first()[0] == 100_000


def test_edge_case_rows_are_not_redacted(spark):
    rows = make_edge_case_documents()
    result = redact_secrets(
        add_clashing_columns(make_documents_df(spark, rows), "n_secrets")
    ).toArrow()
    expected = Counter((doc_id, text or "", 0) for doc_id, text in rows)
    assert count_row_occurrences(result, "doc_id", "text", "n_secrets") == expected
    assert_clashing_columns_preserved(result)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.sql(
        f"SELECT concat(cast(X'FF' AS string), '{FAKE_ACCESS_KEY}') AS text"
    )
    assert find_secrets(docs_df).select("secrets").first().secrets == [
        ("access", 1, 21)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
