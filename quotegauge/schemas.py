"""Explicit schemas for every input. The library never infers a schema from JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Quote fields other than event time, in wire format order.
_COMMON_QUOTE_FIELDS = {
    "symbol": StringType(),
    "bid_exchange": StringType(),
    "bid_price": DoubleType(),
    "bid_size": IntegerType(),
    "ask_exchange": StringType(),
    "ask_price": DoubleType(),
    "ask_size": IntegerType(),
    "conditions": ArrayType(StringType()),
    "tape": StringType(),
}

# Event time is in epoch nanoseconds. It is named ``timestamp`` in JSON and ``ts_ns`` in tables.
WIRE_QUOTE_SCHEMA = _build_schema(**_COMMON_QUOTE_FIELDS, timestamp=LongType())
QUOTE_SCHEMA = _build_schema(**_COMMON_QUOTE_FIELDS, ts_ns=LongType())
QUOTE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in QUOTE_SCHEMA
)
PRICE_COLUMNS = ("bid_price", "ask_price")
CAPTURED_QUOTE_SCHEMA = _build_schema(
    quote_id=LongType(),
    **_COMMON_QUOTE_FIELDS,
    timestamp=LongType(),
    received_at=TimestampType(),
)
FEED_QUOTE_SCHEMA = _build_schema(
    quote_id=LongType(),
    **_COMMON_QUOTE_FIELDS,
    ts_ns=LongType(),
    received_at=TimestampType(),
)

TOPIC_RECORD_SCHEMA = _build_schema(
    msg_offset=LongType(),
    topic=StringType(),
    topic_partition=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_time=TimestampType(),
    msg_time_type=IntegerType(),
)

SPREAD_METRICS = ("min_spread", "max_spread", "avg_spread")
METRICS = (*SPREAD_METRICS, "sample_size")
METRICS_DDL = (
    "min_spread double, max_spread double, avg_spread double, sample_size bigint"
)
POINT_KEY = ("measurement", "point_time")

POINT_WRITE_SCHEMA = _build_schema(
    measurement=StringType(),
    point_time=TimestampType(),
    min_spread=DoubleType(),
    max_spread=DoubleType(),
    avg_spread=DoubleType(),
    sample_size=LongType(),
    batch_id=LongType(),
)

POINT_LINE_SCHEMA = _build_schema(line_id=LongType(), line_text=StringType())

SUBSCRIPTION_SCHEMA = _build_schema(
    measurement=StringType(),
    symbol=StringType(),
    started_at=TimestampType(),
    stopped_at=TimestampType(),
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, or raise an error listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)
