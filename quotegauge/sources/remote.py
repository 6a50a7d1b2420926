"""Write points to a remote time-series store using line protocol."""

import base64
import gzip
import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    size,
    struct,
    to_json,
    when,
)

from quotegauge.functions.line_protocol import format_point_line
from quotegauge.schemas import POINT_LINE_SCHEMA
from quotegauge.session import cached
from quotegauge.sources import filesystem
from quotegauge.sources.store import BatchWriter
from quotegauge.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 30
_MAX_RESPONSE_BYTES = 2_000
_OUTCOME_SCHEMA = pa.schema(
    {"outcome": pa.string(), "points": pa.list_(pa.string()), "response": pa.string()}
)


class PointDeliveryError(RuntimeError):
    """Raised when points were not delivered and continuing would cause data loss."""


def _send(request: Request) -> None:
    urlopen(request, timeout=_TIMEOUT_SECONDS).close()


def _is_retryable(status: int | None) -> bool:
    """Return whether a failure is retryable: no response (``None``), HTTP 429 or a server error."""
    unreachable_or_throttled = status in (None, HTTPStatus.TOO_MANY_REQUESTS)
    return unreachable_or_throttled or status >= HTTPStatus.INTERNAL_SERVER_ERROR


def _encode_lines(points: DataFrame) -> DataFrame:
    """Encode each point as a full-precision ``line``, falling back to JSON in ``unencodable``."""
    fallback_json = when(col("line").isNull(), to_json(struct(*points.columns)))
    return points.withColumn("line", format_point_line()).select(
        "line", fallback_json.alias("unencodable")
    )


@dataclass(frozen=True)
class RemoteStore:
    """A bucket behind an ``/api/v2/write`` endpoint, which executors post to in parallel.

    The store upserts by measurement and time, so retried requests, tasks and batches are
    idempotent. Provide either a ``token``, or a ``username`` and ``password``. ``send``
    performs a request; override it to add a proxy or a certificate.

    Undelivered points are appended to the Parquet table ``quarantine`` with the store's
    response. Clock skew can put a point outside the store's retention period or the line protocol
    timestamp range, and such points must not block a stream indefinitely. Any other rejection
    raises an error, as does any undelivered point if no quarantine is configured.
    """

    url: str
    org: str
    bucket: str
    token: str | None = field(default=None, repr=False)
    username: str | None = None
    password: str = field(default="", repr=False)
    quarantine: str | None = None
    lines_per_request: int = 5_000
    attempts: int = 5
    backoff_seconds: float = 1.0
    send: Callable[[Request], None] = field(default=_send, repr=False)

    def __post_init__(self) -> None:
        if (self.token is None) == (self.username is None):
            raise ValueError("a remote store needs either a token or a username")

    def _authorization(self) -> str:
        if self.token is not None:
            return f"Token {self.token}"
        return (
            "Basic "
            + base64.b64encode(f"{self.username}:{self.password}".encode()).decode()
        )

    def _request(self, lines: list[str]) -> Request:
        query = urlencode({"org": self.org, "bucket": self.bucket, "precision": "ns"})
        request = Request(
            f"{self.url.rstrip('/')}/api/v2/write?{query}",
            data=gzip.compress("\n".join(lines).encode(), compresslevel=1),
            headers={
                "Content-Type": "text/plain; charset=utf-8",
                "Content-Encoding": "gzip",
            },
        )
        request.add_unredirected_header("Authorization", self._authorization())
        return request

    def post(self, lines: list[str]) -> None:
        """Send one request, retrying transient failures with exponential backoff."""
        request = self._request(lines)
        for attempt in range(1, self.attempts + 1):
            try:
                self.send(request)
                return
            except OSError as error:
                status = error.code if isinstance(error, HTTPError) else None
                if attempt == self.attempts or not _is_retryable(status):
                    raise
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))

    def _outcome(self, lines: list[str]) -> dict:
        try:
            self.post(lines)
        except HTTPError as error:
            if error.code != HTTPStatus.UNPROCESSABLE_ENTITY:
                raise
            # This may be a partial write; the store doesn't report which lines it accepted.
            response = error.read(_MAX_RESPONSE_BYTES).decode(errors="replace")
            outcome = (
                "outside_retention" if "retention" in response.lower() else "refused"
            )
            return {"outcome": outcome, "points": lines, "response": response}
        return {"outcome": "delivered", "points": lines}

    def _post_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, unencodable = (
                column.drop_null().to_pylist() for column in batch.columns
            )
            offsets = range(0, len(lines), self.lines_per_request)
            outcomes = [
                self._outcome(lines[offset : offset + self.lines_per_request])
                for offset in offsets
            ]
            if unencodable:
                outcomes.append({"outcome": "unencodable", "points": unencodable})
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    def write(self, points: DataFrame) -> Counter:
        """Write the points and return the delivered, outside_retention and unencodable counts."""
        outcome_ddl = "outcome string, points array<string>, response string"
        with cached(
            _encode_lines(points).mapInArrow(self._post_batches, outcome_ddl)
        ) as outcomes:
            counts = Counter(
                dict(outcomes.groupBy("outcome").agg(F.sum(size("points"))).collect())
            )
            has_failures = counts.total() > counts["delivered"]
            if has_failures and self.quarantine:
                failures = outcomes.filter(col("outcome") != "delivered")
                failed_points = failures.select(
                    explode("points").alias("point"), "outcome", "response"
                )
                failed_points.write.parquet(self.quarantine, mode="append")
        if counts["refused"] or (has_failures and not self.quarantine):
            hint = (
                f"see {self.quarantine}" if self.quarantine else "no quarantine is set"
            )
            raise PointDeliveryError(
                f"points missed {self.bucket}: {dict(counts)}; {hint}"
            )
        return counts

    def batch_writer(self) -> BatchWriter:
        def write_batch(points: DataFrame, batch_id: int) -> None:
            counts = self.write(points)
            level = (
                logging.INFO
                if counts.total() == counts["delivered"]
                else logging.WARNING
            )
            log.log(level, "batch %d to %s: %s", batch_id, self.bucket, dict(counts))

        return write_batch


@dataclass(frozen=True)
class DryRunSender:
    """A ``send`` for :class:`RemoteStore` that saves each request body to a shared directory."""

    path: str

    def __call__(self, request: Request) -> None:
        fs, request_dir = FileSystem.from_uri(f"{self.path}/line_id={time.time_ns()}")
        fs.create_dir(request_dir)
        with fs.open_output_stream(
            f"{request_dir}/{uuid.uuid4().hex}.gz", compression=None
        ) as stream:
            stream.write(request.data)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the saved lines as ``POINT_LINE_SCHEMA``, with the request time as ``line_id``."""
        if not filesystem.exists(spark, self.path):
            return create_empty_df(spark, POINT_LINE_SCHEMA.toDDL())
        lines = spark.read.schema("value string, line_id bigint").text(self.path)
        return lines.select("line_id", col("value").alias("line_text"))


@dataclass(frozen=True)
class Outbox:
    """A staging directory for line protocol output to a remote store, partitioned by batch ID.

    Use it when the cluster can't reach the store. Unencodable points are written as comments.
    Batch IDs come from the streaming query, so an outbox is tied to one checkpoint location.
    """

    path: str

    def batch_writer(self) -> BatchWriter:
        def write_batch(points: DataFrame, batch_id: int) -> None:
            text = coalesce("line", concat(lit("# unencodable: "), "unencodable"))
            lines = _encode_lines(points).select(text)
            lines.write.mode("append").text(f"{self.path}/batch_id={batch_id}")

        return write_batch

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the staged lines as ``POINT_LINE_SCHEMA``, with the batch ID as ``line_id``."""
        lines = spark.read.schema("value string, batch_id bigint").text(self.path)
        return lines.select(
            col("batch_id").alias("line_id"), col("value").alias("line_text")
        )
