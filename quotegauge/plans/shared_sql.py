"""DuckDB SQL fragments shared by the plans. All output timestamps are timezone-naive UTC."""

from datetime import datetime

from quotegauge import defaults


def floor_div(value: str, divisor: int) -> str:
    return f"(({value}) // {divisor} - (({value}) % {divisor} < 0)::BIGINT)"


def truncate_nanos(nanos: str, seconds: int = 1) -> str:
    return f"make_timestamp({floor_div(nanos, seconds * 10**9)} * {seconds * 10**6})"


def bucket(timestamp: str, seconds: int) -> str:
    return f"make_timestamp({floor_div(f'epoch_us({timestamp})', seconds * 10**6)} * {seconds * 10**6})"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


EVENT_TIME = f"make_timestamp({floor_div('ts_ns', 1000)})"

QUOTE_FIELDS = """symbol, bid_exchange, bid_price, bid_size, ask_exchange, ask_price, ask_size,
    conditions, tape, ts_ns"""

METRIC_AGGS = """min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS avg_spread,
    count(*) AS sample_size"""

QUOTES = f"""(
    SELECT * REPLACE ({to_utc("received_at")} AS received_at), ask_price - bid_price AS spread,
           {EVENT_TIME} AS event_time, {truncate_nanos("ts_ns")} AS window_start,
           {truncate_nanos("ts_ns", 60)} AS minute_start, {EVENT_TIME}::DATE AS quote_date
    FROM feed_quotes)"""

IDENTIFIED_QUOTES = (
    f"(SELECT * FROM {QUOTES} WHERE symbol IS NOT NULL AND ts_ns IS NOT NULL)"
)

IS_TRADABLE = """isfinite(bid_price) AND isfinite(ask_price)
    AND bid_price > 0 AND bid_price <= ask_price"""

SPREAD_BPS = "20000 * (ask_price - bid_price) / (ask_price + bid_price)"

TRADABLE_QUOTES = (
    f"(SELECT *, {SPREAD_BPS} AS bps FROM {IDENTIFIED_QUOTES} WHERE {IS_TRADABLE})"
)

ROUTED_QUOTES = f"""(
    SELECT q.*, s.measurement
    FROM {QUOTES} q JOIN subscriptions s ON q.symbol = s.symbol
    WHERE {to_utc("s.started_at")} <= q.event_time
      AND (s.stopped_at IS NULL OR q.event_time < {to_utc("s.stopped_at")}))"""

POINTS = f"""(
    SELECT * REPLACE ({to_utc("point_time")} AS point_time) FROM point_writes
    QUALIFY row_number() OVER (PARTITION BY measurement, point_time ORDER BY batch_id DESC) = 1)"""

# All topic records. ``doc`` holds the payload if it is a JSON object and is NULL otherwise.
RECORDS = f"""(
    SELECT * REPLACE ({to_utc("msg_time")} AS msg_time),
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END
           END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_records))"""


def _extract_price(key: str) -> str:
    return f"""CASE WHEN json_type(doc, '{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      OR (doc ->> '{key}') = 'NaN' THEN try_cast(doc ->> '{key}' AS DOUBLE) END"""


def _extract_integer(key: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(doc ->> '{key}' AS {sql_type}) END"""


PARSED_RECORDS = f"""(
    SELECT *, doc ->> 'symbol' AS symbol, doc ->> 'tape' AS tape,
           doc ->> 'bid_exchange' AS bid_exchange, doc ->> 'ask_exchange' AS ask_exchange,
           {_extract_price("bid_price")} AS bid_price, {_extract_integer("bid_size", "INTEGER")} AS bid_size,
           {_extract_price("ask_price")} AS ask_price, {_extract_integer("ask_size", "INTEGER")} AS ask_size,
           CASE WHEN json_type(doc, 'conditions') = 'ARRAY'
                THEN from_json(doc -> 'conditions', '["VARCHAR"]') END AS conditions,
           {_extract_integer("timestamp", "BIGINT")} AS ts_ns
    FROM {RECORDS})"""

DECODED_QUOTES = f"""(
    SELECT *, ask_price - bid_price AS spread, {truncate_nanos("ts_ns")} AS window_start
    FROM {PARSED_RECORDS} WHERE topic = '{defaults.TOPIC}' AND ts_ns IS NOT NULL)"""
