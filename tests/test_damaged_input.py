"""Fuzz the JSON and line protocol parsers against pure Python reference implementations."""

import json
import math
import random
import re
from contextlib import suppress

from quotegauge.operators.lines import parse_lines
from quotegauge.operators.payloads import parse_records
from quotegauge.schemas import METRICS, POINT_LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from tests.builders import make_df, to_epoch_nanos, record
from tests.comparison import assert_same_rows, collect_rows

N_FUZZ_CASES = 20_000

# Synthetic seed inputs and the tokens used to mutate them.
VALID_PAYLOAD = '{"bid_price": 1.5, "bid_size": 2, "conditions": ["R"], "x": {"y": [1]}, "timestamp": 5}'
JSON_FUZZ_TOKENS = [
    *'{}[]",:\\ \t\n\x00-+.e0é',
    *(
        "null",
        "true",
        "NaN",
        '"NaN"',
        '""',
        "[]",
        "{}",
        "[[1]]",
        "\\u00",
        "1e999",
        "9" * 20,
    ),
    *(
        '"timestamp": "7",',
        ', "timestamp": []',
        ', "bid_price": "1"',
        ', "bid_size": 1.0',
    ),
    *(', "conditions": 1', ', "conditions": [null]'),
]
VALID_LINE = (
    "a\\ b min_spread=0.5,avg_spread=-1e-2,x=1,sample_size=4i 1700000000000000000"
)
LINE_FUZZ_TOKENS = [
    *" ,=\\#i.e-+0\r\té",
    "9" * 20,
    "NaN",
    ",max_spread=1",
    ",min_spread=1",
]


def generate_mutations(seed_text: str, tokens: list[str], n_cases: int) -> list[str]:
    rng, mutations = random.Random(0), set()
    for _ in range(n_cases):
        text = seed_text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *tokens])
                + text[pos + rng.choice([0, 0, 1, 3, 9]) :]
            )
        mutations.add(text)
    return sorted(mutations)


def reference_decode_payload(text: str) -> tuple:
    def int_or_none(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    try:
        fields = json.loads(text)
        price = fields.get("bid_price")
        ts_ns = int_or_none(fields.get("timestamp"), 63)
    except (ValueError, AttributeError):
        return "malformed", None, None, None, None
    conditions = fields.get("conditions")
    return (
        "no_time" if ts_ns is None else None,
        float(price) if type(price) in (int, float) or price == "NaN" else None,
        int_or_none(fields.get("bid_size"), 31),
        len(conditions) if isinstance(conditions, list) else None,
        ts_ns,
    )


def test_payload_parser_matches_reference_on_fuzzed_input(spark):
    mutations = generate_mutations(VALID_PAYLOAD, JSON_FUZZ_TOKENS, N_FUZZ_CASES)
    records = make_df(
        spark, [record(text.encode()) for text in mutations], TOPIC_RECORD_SCHEMA
    )
    actual = parse_records(records).selectExpr(
        "string(msg_value)",
        "reason",
        "bid_price",
        "bid_size",
        "size(conditions)",
        "ts_ns",
    )
    assert_same_rows(
        actual, [(text, *reference_decode_payload(text)) for text in mutations]
    )


def test_deeply_nested_or_oversized_payloads_are_rejected_without_raising(spark):
    payloads = [
        b"[" * 100_000,
        b'{"a":' * 100_000,
        b'{"timestamp": ' + b"9" * 100_000 + b"}",
    ]
    records = make_df(
        spark, [record(payload) for payload in payloads], TOPIC_RECORD_SCHEMA
    )
    assert parse_records(records).filter("reason IS NOT NULL").count() == len(payloads)


def reference_parse_line(text: str) -> tuple:
    """Parse a line into a point. Raise ``ValueError`` if it contains no valid point."""

    def parse_number(pattern, convert, value, bound):
        match = re.fullmatch(pattern, value)
        if (
            not match
            or not -bound <= convert(match[1]) < bound
            or math.isinf(float(match[1]))
        ):
            raise ValueError(value)
        return convert(match[1])

    measurement, fields, timestamp = re.split(r"(?<!\\) ", text.strip(" \r"))
    metrics = {}
    for field, value in (pair.split("=", 1) for pair in fields.split(",")):
        if not field or field in metrics:
            raise ValueError(field)
        if field == "sample_size":
            metrics[field] = parse_number(r"([+-]?\d+)i", int, value, 2**63)
        elif field in METRICS:
            metrics[field] = parse_number(r"([-+.\deE]+)", float, value, math.inf)
    if not metrics or measurement.startswith("#"):
        raise ValueError(text)
    micros = parse_number(r"([+-]?\d+)", int, timestamp, 2**63) // 1_000
    return (
        re.sub(r"\\([, ])", r"\1", measurement),
        micros * 1_000,
        *map(metrics.get, METRICS),
    )


def test_line_parser_matches_reference_on_fuzzed_input(spark):
    mutations = generate_mutations(VALID_LINE, LINE_FUZZ_TOKENS, N_FUZZ_CASES)
    expected = []
    for text in mutations:
        with suppress(ValueError):
            expected.append((text, *reference_parse_line(text)))
    lines = make_df(
        spark,
        [{"line_id": 0, "line_text": text} for text in mutations],
        POINT_LINE_SCHEMA,
    )
    valid_rows = collect_rows(
        parse_lines(lines).filter("reason IS NULL").drop("line_id", "reason")
    )
    actual = [
        (text, measurement, to_epoch_nanos(time), *values)
        for text, measurement, time, *values in valid_rows
    ]
    assert_same_rows(actual, expected)
