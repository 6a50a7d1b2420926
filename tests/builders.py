"""Builders for small synthetic test inputs. Times are given in seconds after ``T0``."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotegauge import defaults
from quotegauge.schemas import FEED_QUOTE_SCHEMA, QUOTE_SCHEMA, WIRE_QUOTE_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def to_epoch_nanos(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1_000


def quote(
    seconds: float | None,
    bid: float | None = 100.0,
    ask: float | None = 100.25,
    **changes,
):
    return {
        "symbol": "AAA",
        "bid_exchange": "V",
        "bid_price": bid,
        "bid_size": 2,
        "ask_exchange": "V",
        "ask_price": ask,
        "ask_size": 3,
        "conditions": ["R"],
        "tape": "C",
        "ts_ns": None if seconds is None else to_epoch_nanos(at(seconds)),
        "received_at": at(seconds or 0),
        **changes,
    }


def encode_payload(row: dict) -> bytes:
    return json.dumps(
        {
            key: row[column]
            for key, column in zip(WIRE_QUOTE_SCHEMA.names, QUOTE_SCHEMA.names)
        }
    ).encode()


def record(value: bytes | None, offset: int = 0, **changes) -> dict:
    return {
        "msg_offset": offset,
        "topic": defaults.TOPIC,
        "topic_partition": 0,
        "msg_value": value,
        "msg_time": T0,
        "msg_time_type": 0,
        **changes,
    }


def point(
    seconds: float, spread: float | None = 0.5, size: int = 1, batch: int = 0, **changes
):
    return {
        "measurement": "desk",
        "point_time": at(seconds),
        "min_spread": spread,
        "max_spread": spread,
        "avg_spread": spread,
        "sample_size": size,
        "batch_id": batch,
        **changes,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``. A missing ``quote_id`` defaults to the row index."""
    rows_with_ids = [{"quote_id": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = FEED_QUOTE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_stream_file(
    source_dir: Path, rows: list[dict], schema: StructType = FEED_QUOTE_SCHEMA
) -> str:
    """Atomically add a Parquet file to a stream's source directory and return the directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), source_dir / f".{filename}")
    (source_dir / f".{filename}").rename(source_dir / filename)
    return str(source_dir)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
