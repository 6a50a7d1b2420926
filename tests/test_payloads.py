"""Tests for quote encoding and decoding. Malformed payloads are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from quotegauge.operators.payloads import decode_quotes, encode_quotes, parse_records
from quotegauge.operators.topic_audits import profile_fields
from quotegauge.plans.delivery import ingest_feed_to_topic
from quotegauge.plans.parameters import SYMBOL
from quotegauge.schemas import QUOTE_SCHEMA, TOPIC_RECORD_SCHEMA, WIRE_QUOTE_SCHEMA
from quotegauge.sources.tables import FEED_QUOTES
from tests.builders import INF, NAN, make_df, record
from tests.comparison import assert_same_rows, collect_rows

CHECKED_COLUMNS = ("bid_price", "bid_size", "conditions", "ts_ns")
ALL_NULLS = (None, None, None, None)

# Each case is (payload, expected rejection reason, expected decoded fields).
CASES = [
    (
        b'{"timestamp": 5, "bid_price": 10, "other": {"bid_size": 9}}',
        None,
        (10.0, None, None, 5),
    ),
    (b' {\n"timestamp": -5, "bid_size": 2}\n', None, (None, 2, None, -5)),
    (b'{"timestamp": 5, "bid_price": "10.5", "bid_size": 2}', None, (None, 2, None, 5)),
    (b'{"timestamp": 5, "bid_price": NaN}', None, (NAN, None, None, 5)),
    (
        b'{"timestamp": 5, "bid_price": "NaN", "bid_size": 1.0}',
        None,
        (NAN, None, None, 5),
    ),
    (
        b'{"timestamp": 5, "bid_price": -Infinity, "bid_size": ""}',
        None,
        (-INF, None, None, 5),
    ),
    (
        b'{"timestamp": 5, "bid_price": "Infinity", "symbol": "INFY"}',
        None,
        (INF, None, None, 5),
    ),
    (b'{"timestamp": 5, "bid_price": 1e999}', None, (INF, None, None, 5)),
    (b'{"timestamp": 5, "bid_price": "+INF"}', None, (None, None, None, 5)),
    (b'{"timestamp": 5, "bid_price": "-INF"}', None, (None, None, None, 5)),
    (b'{"timestamp": 5, "bid_price": "+Infinity"}', None, (None, None, None, 5)),
    (
        b'{"bid_size": 3000000000, "bid_price": 1e2, "timestamp": 5}',
        None,
        (100.0, None, None, 5),
    ),
    (
        b'{"conditions": "R", "bid_price": [1], "timestamp": 5}',
        None,
        (None, None, None, 5),
    ),
    (
        b'{"conditions": ["R", null, "R"], "timestamp": 5}',
        None,
        (None, None, ("R", None, "R"), 5),
    ),
    (b'{"Bid_Price": 1, "\\u0074imestamp": 5}', None, (None, None, None, 5)),
    (
        b'{"timestamp": 4, "timestamp": 5, "bid_size": "x", "bid_size": 2}',
        None,
        (None, 2, None, 5),
    ),
    (
        b'{"timestamp": 5, "bid_price": 1, "bid_price": "1"}',
        None,
        (None, None, None, 5),
    ),
    (
        b'{"timestamp": 5, "conditions": [], "conditions": "[]"}',
        None,
        (None, None, None, 5),
    ),
    (b'{"timestamp": 5, "bid_size": 1, "bid_size": null}', None, (None, None, None, 5)),
    (b'{"timestamp": 9223372036854775807}', None, (None, None, None, 2**63 - 1)),
    (b'{"timestamp": 9223372036854775808}', "no_time", ALL_NULLS),
    (b'{"timestamp": 5, "timestamp": "5"}', "no_time", ALL_NULLS),
    (
        b'{"timestamp": "2024-01-01T00:00:00Z", "bid_size": 2}',
        "no_time",
        (None, 2, None, None),
    ),
    (b'{"Timestamp": 5}', "no_time", ALL_NULLS),
    (b"{}", "no_time", ALL_NULLS),
    (b'{"timestamp": 5', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "conditions": ["R"', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "conditions": ["R", tru]}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5,}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5} x', "malformed", ALL_NULLS),
    (b'{"timestamp": 5}]}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5}],"x":[1', "malformed", ALL_NULLS),
    (b'{"timestamp": 5}],"closed":true} junk', "malformed", ALL_NULLS),
    (b'1],"values":[{"timestamp": 5}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5},{}]}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "bid_price": +INF}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "note": "\\"", "other": -INF}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "bid_price": +Infinity}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5}, {"timestamp": 6}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "note": "\\q"}', "malformed", ALL_NULLS),
    (b'{"timestamp": 5, "note": "\xff"}', "malformed", ALL_NULLS),
    (b"{'timestamp': 5}", "malformed", ALL_NULLS),
    (b'[{"timestamp": 5}]', "malformed", ALL_NULLS),
    (b"null", "malformed", ALL_NULLS),
    (b"5", "malformed", ALL_NULLS),
    (b'""', "malformed", ALL_NULLS),
    (b" ", "malformed", ALL_NULLS),
    (b"", "empty", ALL_NULLS),
    (None, "empty", ALL_NULLS),
]


def test_payloads_parse_to_expected_fields_and_rejection_reasons(spark):
    records = [record(value, offset) for offset, (value, _, _) in enumerate(CASES)]
    decoded = parse_records(
        make_df(spark, records, TOPIC_RECORD_SCHEMA), CHECKED_COLUMNS
    )
    expected = [(value, reason, *fields) for value, reason, fields in CASES]
    assert_same_rows(decoded.select("msg_value", "reason", *CHECKED_COLUMNS), expected)


def test_truncated_payloads_are_rejected_as_malformed(spark):
    payload = b'{"timestamp": 5, "conditions": ["R", "a\\"]"], "route": {"via": [1]}, "bid_size": 20}'
    records = [record(payload[:length]) for length in range(1, len(payload))]
    reasons = (
        parse_records(make_df(spark, records, TOPIC_RECORD_SCHEMA))
        .select("reason")
        .distinct()
    )
    assert collect_rows(reasons) == [("malformed",)]


texts = st.none() | st.text(st.characters(codec="utf-8"), max_size=6)
prices = st.none() | st.floats()
sizes = st.none() | st.integers(-(2**31), 2**31 - 1)
quote_strategy = st.fixed_dictionaries(
    {
        **dict.fromkeys(("symbol", "bid_exchange", "ask_exchange", "tape"), texts),
        **dict.fromkeys(("bid_price", "ask_price"), prices),
        **dict.fromkeys(("bid_size", "ask_size"), sizes),
        "conditions": st.none() | st.lists(texts, max_size=3),
        "ts_ns": st.integers(-(2**63), 2**63 - 1),
    }
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(quote_strategy, min_size=10, max_size=20))
def test_encode_decode_round_trip_is_lossless(spark, rows):
    quotes = make_df(spark, rows, QUOTE_SCHEMA)
    decoded = decode_quotes(encode_quotes(quotes))
    assert sorted(map(repr, collect_rows(decoded))) == sorted(
        map(repr, collect_rows(quotes))
    )


def test_quotes_for_symbol_are_published_as_standard_json(spark, awkward):
    published = ingest_feed_to_topic(spark, awkward).collect()
    assert {(row.topic, row.msg_key) for row in published} == {("raw-data", None)}
    assert not any("\n" in row.msg_value for row in published)

    payloads = [json.loads(row.msg_value) for row in published]
    assert {tuple(fields) for fields in payloads} == {tuple(WIRE_QUOTE_SCHEMA.names)}
    for fields in payloads:
        for price_field in ("bid_price", "ask_price"):
            if isinstance(fields[price_field], str):
                fields[price_field] = float(fields[price_field])
                assert not math.isfinite(fields[price_field])
    expected = FEED_QUOTES.read(spark, awkward).filter(f"symbol = '{SYMBOL}'")
    assert_same_rows(
        [fields.values() for fields in payloads], expected.select(*QUOTE_SCHEMA.names)
    )
    assert_same_rows(
        [row[3:] for row in published],
        expected.select("symbol", "bid_price", "ask_price", "ts_ns"),
    )


def test_field_profile_distinguishes_quoted_from_unquoted_values(spark):
    long_text = '\\"' * 50_000
    values = [
        b'{"a": NaN, "b": "NaN", "c": "[", "d": "true", "e": 1, "e": null, "\\u0066": {"g": 1}}',
        f'{{"a": "{long_text}"}}'.encode(),
        b"{}",
        b"{}",
        b"[]",
        b'{"a": 1}],"x":[1',
    ]
    profile = profile_fields(
        make_df(spark, [record(value) for value in values], TOPIC_RECORD_SCHEMA)
    )
    field_types = [
        ("a", "number"),
        ("e", "null"),
        ("f", "object"),
        *((key, "string") for key in "abcd"),
    ]
    expected = [(*field_type, 0.25) for field_type in field_types]
    assert_same_rows(profile.select("field_name", "json_type", "share"), expected)
