"""Integration tests for the two-job deployment, its configuration and remote store delivery.

Hosts and tokens are dummy values. HTTP requests are recorded and never sent.
"""

import gzip
import io
import json
import time
import tomllib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import StreamingQueryException

from quotegauge.schemas import POINT_WRITE_SCHEMA
from quotegauge.sources.feeds import Feed
from quotegauge.sources.remote import RemoteStore, PointDeliveryError
from quotegauge.sources.store import Store
from quotegauge.sources.topics import FolderTopic, KafkaTopic
from quotegauge.streaming.deployment import Deployment, RetentionPolicy, load_deployment
from quotegauge.streaming.spread_job import SpreadJobConfig
from tests.builders import (
    T0,
    at,
    write_stream_file,
    make_df,
    to_epoch_nanos,
    point,
    quote,
)
from tests.comparison import assert_same_rows, collect_rows

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
TRIGGER_INTERVAL = "200 milliseconds"


def make_remote_store(**options) -> RemoteStore:
    return RemoteStore(
        "https://store.example.com/", "our org", "spreads", "made-up", **options
    )


def make_deployment(base_dir: Path, store) -> Deployment:
    feed = Feed(str(base_dir / "feed"))
    topic = FolderTopic(str(base_dir / "topic"))
    return Deployment("AAA", feed, topic, store, str(base_dir / "progress"))


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "gave up waiting"
        time.sleep(0.2)


def test_deployment_updates_store_until_stopped(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    write_stream_file(tmp_path / "feed", [quote(0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            make_deployment(tmp_path, store).run, spark, TRIGGER_INTERVAL
        )
        try:
            wait_until(
                lambda: collect_rows(store.read().select("sample_size")) == [(1,)]
            )
            write_stream_file(tmp_path / "feed", [quote(0.5), quote(0.5, symbol="BBB")])
            wait_until(
                lambda: collect_rows(store.read().select("sample_size")) == [(2,)]
            )
        finally:
            for query in spark.streams.active[:1]:
                query.processAllAvailable()
                query.stop()
        future.result(timeout=60)
    assert spark.streams.active == []


def test_job_failure_stops_both_queries(spark, tmp_path):
    def reject_request(request):
        raise PermissionError("no such token")

    write_stream_file(tmp_path / "feed", [quote(0)])
    with pytest.raises(StreamingQueryException, match="no such token"):
        make_deployment(
            tmp_path, make_remote_store(send=reject_request, attempts=1)
        ).run(spark, TRIGGER_INTERVAL)
    assert spark.streams.active == []


def test_executors_post_every_point_in_bounded_requests(spark, tmp_path):
    def record_request(request):
        body = gzip.decompress(request.data).decode()
        recorded = [request.full_url, dict(request.header_items()), body]
        (tmp_path / f"{uuid.uuid4().hex}.json").write_text(json.dumps(recorded))

    write_stream_file(
        tmp_path / "feed", [quote(second, ask=100.02) for second in range(40)]
    )
    make_deployment(
        tmp_path, make_remote_store(send=record_request, lines_per_request=3)
    ).run(spark)

    urls, headers, bodies = zip(
        *(json.loads(file.read_text()) for file in tmp_path.glob("*.json"))
    )
    query = "org=our+org&bucket=spreads&precision=ns"
    assert set(urls) == {f"https://store.example.com/api/v2/write?{query}"}
    assert {request_headers["Authorization"] for request_headers in headers} == {
        "Token made-up"
    }
    assert max(len(body.splitlines()) for body in bodies) == 3
    fields = ",".join(
        f"{name}_spread={100.02 - 100.0}" for name in ("min", "max", "avg")
    )
    assert sorted(line for body in bodies for line in body.splitlines()) == [
        f"testmeasurement {fields},sample_size=1i {1704067200 + second}000000000"
        for second in range(40)
    ]


def make_http_error(status_code: int) -> HTTPError:
    return HTTPError("https://store.example.com", status_code, "", None, None)


@pytest.mark.parametrize(
    ("errors", "calls", "succeeds"),
    [
        ([URLError("down"), make_http_error(429)], 3, True),
        ([make_http_error(503)] * 3, 3, False),
        ([make_http_error(401)], 1, False),
        ([make_http_error(422)], 1, False),
    ],
)
def test_only_transient_errors_are_retried(errors, calls, succeeds):
    requests = []

    def send(request):
        requests.append(request)
        if len(requests) <= len(errors):
            raise errors[len(requests) - 1]

    store = make_remote_store(send=send, attempts=3, backoff_seconds=0)
    if succeeds:
        store.post(["line"])
    else:
        with pytest.raises(HTTPError):
            store.post(["line"])
    assert len(requests) == calls


@pytest.mark.parametrize(
    ("response", "has_quarantine", "outcome"),
    [
        ("partial write: points beyond retention policy", True, "outside_retention"),
        ("partial write: points beyond retention policy", False, "outside_retention"),
        ("partial write: field type conflict", True, "refused"),
    ],
)
def test_undelivered_points_are_quarantined_or_raise(
    spark, tmp_path, response, has_quarantine, outcome
):
    def reject_old_points(request):
        if gzip.decompress(request.data).startswith(b"old"):
            raise HTTPError(
                request.full_url, 422, "", None, io.BytesIO(response.encode())
            )

    rows = [point(0), point(1), point(0, measurement="old"), point(1e10)]
    quarantine_path = str(tmp_path / "quarantine") if has_quarantine else None
    store = make_remote_store(
        send=reject_old_points, lines_per_request=1, quarantine=quarantine_path
    )
    if has_quarantine and outcome == "outside_retention":
        counts = store.write(make_df(spark, rows, POINT_WRITE_SCHEMA))
        assert counts == {"delivered": 2, outcome: 1, "unencodable": 1}
    else:
        with pytest.raises(PointDeliveryError, match=outcome):
            store.write(make_df(spark, rows, POINT_WRITE_SCHEMA))
    if has_quarantine:
        quarantined = spark.read.parquet(quarantine_path).select("outcome", "response")
        assert_same_rows(quarantined, [(outcome, response), ("unencodable", None)])


def test_uses_basic_auth_without_token():
    requests = []
    replace(
        make_remote_store(send=requests.append),
        token=None,
        username="made",
        password="up",
    ).post(["line"])
    assert requests[0].get_header("Authorization") == "Basic bWFkZTp1cA=="


def test_quarantines_future_dated_quotes_and_logs_dropped_late_quotes(
    spark, tmp_path, caplog
):
    store = Store(spark, str(tmp_path / "store"))
    quarantine_path = str(tmp_path / "quarantine")
    job_config = SpreadJobConfig(
        **tomllib.loads((EXAMPLES_DIR / "live.toml").read_text())["job"]
    )
    for quotes in ([quote(0), quote(5e9)], [quote(1), quote(-7_200)]):
        write_stream_file(tmp_path / "feed", quotes)
        replace(
            make_deployment(tmp_path, store), job=job_config, quarantine=quarantine_path
        ).run(spark)
    assert_same_rows(store.read().select("point_time"), [(at(0),), (at(1),)])
    assert collect_rows(spark.read.parquet(quarantine_path).select("ts_ns")) == [
        (to_epoch_nanos(at(5e9)),)
    ]
    assert "dropped 1 groups of late quotes" in caplog.text


def test_retention_policy_deletes_expired_points(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    now = time.time() - T0.timestamp()
    write_stream_file(tmp_path / "feed", [quote(0), quote(now)])
    replace(
        make_deployment(tmp_path, store), retention=RetentionPolicy(grace_seconds=0)
    ).run(spark)
    assert collect_rows(store.rows_on_disk().select("point_time")) == [(at(int(now)),)]


def test_live_config_reads_secrets_from_env_and_omits_them_from_repr(
    spark, monkeypatch
):
    monkeypatch.setenv("QUOTEGAUGE_BROKER_JAAS", "made-up login")
    monkeypatch.delenv("QUOTEGAUGE_STORE_TOKEN", raising=False)
    with pytest.raises(ValueError, match="QUOTEGAUGE_STORE_TOKEN"):
        load_deployment(spark, str(EXAMPLES_DIR / "live.toml"))

    monkeypatch.setenv("QUOTEGAUGE_STORE_TOKEN", "made-up token")
    deployment = load_deployment(spark, str(EXAMPLES_DIR / "live.toml"))
    assert isinstance(deployment.topic, KafkaTopic)
    assert deployment.topic.options["kafka.sasl.jaas.config"] == "made-up login"
    assert (deployment.store.token, deployment.job.lateness_seconds) == (
        "made-up token",
        3600,
    )
    assert "made-up" not in repr(deployment)
