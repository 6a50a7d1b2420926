"""A small synthetic recording with far more dirty data and skew than a real one.

Half of the quotes share one symbol, and many are duplicates of one quote. Timestamps include ties,
values clustered around second, hour and day boundaries, and values before the Unix epoch. The
malformed payloads and lines are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotegauge import defaults
from quotegauge.plans.parameters import (
    AS_OF,
    INCIDENT_TIME,
    RECORDING_START,
    SYMBOL,
    TEST_START,
)
from quotegauge.sources import tables
from tests.builders import (
    EPOCH,
    INF,
    NAN,
    make_arrow_table,
    to_epoch_nanos,
    encode_payload,
    record,
)

SYMBOLS = [SYMBOL] * 7 + [
    "BBB",
    "BBB",
    "CCC",
    SYMBOL.lower(),
    "",
    "ＺＺ\U0001f600",
    None,
]
MEASUREMENTS = [defaults.MEASUREMENT] * 4 + [
    "TestMeasurement",
    "desk 2,x",
    "écart_価格",
    "a\\b=c",
]
EDGE_CASE_PRICES = [None, NAN, INF, -INF, 0.0, -1.0, 0.01, 99999.99]
EDGE_CASE_TIMESTAMPS = [None, 0, -1, -1_000_000_001, -86_400_000_000_001, 1_706_540_000]
CONDITIONS = [["R"]] * 6 + [
    None,
    [],
    [None],
    ["R", None, "R"],
    ["Y", "R"],
    [" ", "r", ""],
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"link lost",
    b'{"timestamp": 5, "symbol": "\xff"}',
    b'[{"timestamp": 5}]',
    b'{"timestamp": 5} and more',
    b'{"timestamp": 5}, {"timestamp": 6}',
    b"{'timestamp': 5}",
    b'{"timestamp": "5"}',
    b'{"timestamp": 5.0}',
    b'{"timestamp": 9223372036854775808}',
    b'{"Timestamp": 5, "a/b~": [1], "": true}',
    b'{"timestamp": 5, "conditions": ["R", tru], "bid_price": 1}',
    b'{"timestamp": -5, "bid_price": "1.5", "ask_price": {"timestamp": 9}, "conditions": "R"}',
    b'{"timestamp": 7, "bid_price": 1, "ask_price": "NaN", "bid_size": 1.0}',
    b'{"timestamp": 7, "ask_size": 3000000000}',
]
MALFORMED_LINES = [
    None,
    "",
    " \r",
    "# a comment",
    "desk",
    "desk 5",
    "desk  sample_size=1i 5",
    "desk sample_size=1 5",
    "desk sample_size=1i 5.0",
    "desk sample_size=1i 9223372036854775808",
    "desk sample_size=1i, 5",
    "desk sample_size=1i,sample_size=1i 5",
    "desk avg_spread=NaN 5",
    "desk avg_spread=1e999 5",
    "desk lag=3i 5",
    "desk max_spread=2.5E-2,lag=3i,lag=x,xmin_spread=1 -1",
    "  desk min_spread=-3 1999\r",
]


def _generate_timestamp(rng: random.Random, base_times: list[datetime]) -> datetime:
    max_offset_seconds = rng.choice([3, 40, 1_500])
    micros = rng.choice([0, 0, 999_999, 500_000, rng.randrange(1_000_000)])
    base_time = rng.choice(base_times)
    offset = timedelta(
        seconds=rng.randint(-max_offset_seconds, max_offset_seconds),
        microseconds=micros,
    )
    return base_time + offset


def _generate_quote(rng: random.Random) -> dict:
    def maybe_inject_edge_case(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    event_time = _generate_timestamp(rng, [INCIDENT_TIME, TEST_START])
    bid_cents = rng.randint(1_000, 1_010)
    spread_cents = rng.choice([-1, 0, 1, 1, 2, 2, 3, 4, 6, 9, 14, 40])
    return {
        "symbol": rng.choice(SYMBOLS),
        "bid_exchange": maybe_inject_edge_case(rng.choice("VKP"), [None, "", "é"]),
        "bid_price": maybe_inject_edge_case(bid_cents / 100, EDGE_CASE_PRICES),
        "bid_size": maybe_inject_edge_case(rng.randint(1, 9), [None, 0, -1, 2**31 - 1]),
        "ask_exchange": maybe_inject_edge_case(rng.choice("VKP"), [None, "", "v"]),
        "ask_price": maybe_inject_edge_case(
            (bid_cents + spread_cents) / 100, EDGE_CASE_PRICES
        ),
        "ask_size": maybe_inject_edge_case(rng.randint(1, 9), [None, 0, 2**31 - 1]),
        "conditions": rng.choice(CONDITIONS),
        "tape": maybe_inject_edge_case(rng.choice("AC"), [None, "", 'a"\n\\']),
        "ts_ns": maybe_inject_edge_case(
            to_epoch_nanos(event_time) + rng.choice([0, 0, 999]), EDGE_CASE_TIMESTAMPS
        ),
        "received_at": event_time
        + timedelta(seconds=rng.choice([0, 0, 0, 0.02, 1, 2, -0.5, 60, 400])),
    }


def _generate_feed_quotes(rng: random.Random) -> list[dict]:
    quotes = [_generate_quote(rng) for _ in range(2_000)]
    duplicate_quote = {
        **quotes[0],
        "symbol": SYMBOL,
        "bid_price": 10.0,
        "ask_price": 10.02,
    }
    for original in [duplicate_quote] * 300 + quotes[:100]:
        delay = timedelta(seconds=rng.choice([0, 1, 200_000]))
        quotes.append({**original, "received_at": original["received_at"] + delay})
    ids = rng.sample(range(-(2**40), 2**40), len(quotes))
    return [{**quote, "quote_id": quote_id} for quote, quote_id in zip(quotes, ids)]


def _generate_topic_records(rng: random.Random) -> list[dict]:
    payloads = [
        encode_payload(_generate_quote(rng)) for _ in range(500)
    ] + MALFORMED_PAYLOADS * 3
    payloads += [payload[: rng.randrange(len(payload))] for payload in payloads[:20]]
    rng.shuffle(payloads)
    next_offset, records = {}, []
    for payload in payloads:
        topic = rng.choice([defaults.TOPIC] * 9 + ["Raw-Data"])
        partition = rng.choice([0, 0, 1, 7])
        offset = next_offset.get((topic, partition), partition * 2**33)
        next_offset[topic, partition] = offset + rng.choice([1] * 9 + [2, 50])
        msg_time = INCIDENT_TIME + timedelta(
            seconds=rng.randint(-60, -1 if partition == 7 else 1)
        )
        metadata = {"topic": topic, "topic_partition": partition, "msg_time": msg_time}
        records.append(record(payload, offset, **metadata))
    return records


def _generate_point_writes(rng: random.Random) -> list[dict]:
    def generate_spread() -> float | None:
        if rng.random() < 0.1:
            return rng.choice(
                [None, NAN, INF, -INF, -0.0, -4e-7, 0.0000005, 1.0000005, 9.0]
            )
        return rng.randint(1, 8) / 100

    base_times = [AS_OF - defaults.RETENTION, RECORDING_START, INCIDENT_TIME, EPOCH]
    writes = {}
    for _ in range(1_500):
        point_time = (
            RECORDING_START
            if rng.random() < 0.1
            else _generate_timestamp(rng, base_times)
        )
        key = {
            "measurement": rng.choice(MEASUREMENTS),
            "point_time": (
                point_time if rng.random() < 0.1 else point_time.replace(microsecond=0)
            ),
            "batch_id": rng.randint(-20, 60),
        }
        metrics = {
            name: generate_spread()
            for name in ("min_spread", "max_spread", "avg_spread")
        }
        if rng.random() < 0.2:
            metrics = {"min_spread": None, "max_spread": NAN, "avg_spread": 0.02}
        writes[tuple(key.values())] = {
            **key,
            **metrics,
            "sample_size": rng.randint(1, 2),
        }
    return [*writes.values(), *rng.choices(list(writes.values()), k=100)]


def _generate_point_lines(rng: random.Random) -> list[dict]:
    lines = list(MALFORMED_LINES)
    for _ in range(100):
        escaped_name = rng.choice(MEASUREMENTS).replace(",", "\\,").replace(" ", "\\ ")
        fields = [
            "min_spread=0.01",
            f"avg_spread={rng.random()}",
            "sample_size=4i",
            "lag=1i",
        ]
        line = f"{escaped_name} {','.join(rng.sample(fields, 3))} {rng.randint(-3_000, 3_000)}"
        lines.append(line if rng.random() < 0.8 else line[: rng.randrange(len(line))])
    return [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines)
    ]


def _generate_subscriptions() -> list[dict]:
    columns = ("measurement", "symbol", "started_at", "stopped_at")
    half_second = timedelta(seconds=0.5)
    rows = [
        (defaults.MEASUREMENT, SYMBOL, EPOCH, None),
        ("desk 2,x", SYMBOL, INCIDENT_TIME + half_second, TEST_START + half_second),
        ("TestMeasurement", SYMBOL.lower(), INCIDENT_TIME, TEST_START),
        ("no_history", "BBB", RECORDING_START, None),
        ("never_quoted", "QQQ", RECORDING_START, None),
        ("ends_before_it_starts", "CCC", TEST_START, INCIDENT_TIME),
    ]
    return [dict(zip(columns, row)) for row in rows]


def write_recording(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in tables.ALL_TABLES:
        pq.write_table(
            make_arrow_table(rows_by_table.get(table.name, []), table.schema),
            table.path(str(output_dir)),
        )
    return str(output_dir)


def write_edge_case_recording(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        tables.FEED_QUOTES.name: _generate_feed_quotes(rng),
        tables.TOPIC_RECORDS.name: _generate_topic_records(rng),
        tables.POINT_WRITES.name: _generate_point_writes(rng),
        tables.POINT_LINES.name: _generate_point_lines(rng),
        tables.SUBSCRIPTIONS.name: _generate_subscriptions(),
    }
    rows_by_table[tables.PAIRED_QUOTES.name] = rows_by_table[tables.FEED_QUOTES.name]
    rows_by_table[tables.PAIRED_WRITES.name] = rows_by_table[tables.POINT_WRITES.name]
    return write_recording(output_dir, rows_by_table)
