"""End-to-end CLI tests, from feed ingestion to charting and export."""

import gzip
import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from quotegauge.cli import main
from quotegauge.plans.catalog import discover_plans
from quotegauge.schemas import POINT_LINE_SCHEMA, SUBSCRIPTION_SCHEMA
from quotegauge.session import build_session
from quotegauge.sources.store import Store
from quotegauge.streaming.ingestion import read_loaded_quotes
from tests.builders import T0, at, write_stream_file, to_epoch_nanos, quote
from tests.comparison import assert_same_rows

ROOT = Path(__file__).parent.parent
SETTINGS_FILE = ROOT / "examples" / "folders.toml"


def test_run_compact_chart_and_export(spark, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    store_path = str(tmp_path / "store")
    settings_path.write_text(SETTINGS_FILE.read_text().replace("data/", f"{tmp_path}/"))
    quotes = [quote(-1), quote(0), quote(1, ask=100.75)]
    write_stream_file(tmp_path / "feed", [{**row, "symbol": "ZQVX"} for row in quotes])

    main(["run", str(settings_path)], spark)
    main(
        ["compact", store_path, "--as-of", "2024-01-02", "--retention-days", "1"], spark
    )
    assert "no longer read" in capsys.readouterr().out

    chart_path = str(tmp_path / "chart")
    main(
        [
            "chart",
            store_path,
            "--metrics=avg_spread",
            "--as-of=2024-01-02",
            "--output",
            chart_path,
        ],
        spark,
    )
    smoothed = spark.read.parquet(chart_path).select("point_time", "moving_avg")
    assert_same_rows(smoothed, [(at(0), 0.25), (at(1), 0.5)])

    raw_path = str(tmp_path / "raw")
    range_args = ["--since=2024-01-01", "--until=2024-01-01T00:00:01"]
    main(
        [
            "values",
            store_path,
            "--metrics=max_spread",
            *range_args,
            "--output",
            raw_path,
        ],
        spark,
    )
    assert_same_rows(spark.read.parquet(raw_path), [(at(0), "max_spread", 0.25)])

    main(["export-lines", store_path, str(tmp_path / "export")], spark)
    assert spark.read.text(capsys.readouterr().out.split()[-1]).count() == 2


def test_compact_uses_store_key_columns(spark, tmp_path):
    quotes_path = write_stream_file(
        tmp_path / "quotes", [quote(0), quote(0, symbol="BBB")]
    )
    store_path = str(tmp_path / "store")
    main(["backfill", quotes_path, store_path], spark)
    main(["compact", store_path, "--as-of=2024-01-02"], spark)
    assert_same_rows(
        Store.open(spark, store_path).read().select("symbol"), [("AAA",), ("BBB",)]
    )


def test_import_repair_and_rollup(spark, tmp_path, capsys):
    line = {"line_id": 0, "line_text": f"desk sample_size=4i {to_epoch_nanos(T0)}"}
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": T0}
    lines_path = write_stream_file(tmp_path / "lines", [line], POINT_LINE_SCHEMA)
    quotes_path = write_stream_file(tmp_path / "quotes", [quote(0), quote(1)])
    subscriptions_path = write_stream_file(
        tmp_path / "subscriptions", [subscription], SUBSCRIPTION_SCHEMA
    )
    store_path, hourly_path, output_path = (
        str(tmp_path / name) for name in ("store", "hourly", "shown")
    )

    main(["import-lines", lines_path, store_path, str(tmp_path / "rejects")], spark)
    main(["repair", quotes_path, subscriptions_path, store_path], spark)
    assert "added 1 points" in capsys.readouterr().out
    main(["rollup", store_path, hourly_path, "2024-01-01"], spark)
    main(["show", hourly_path, "--output", output_path], spark)
    assert_same_rows(
        spark.read.parquet(output_path).select("n_points", "sample_size"), [(2, 5)]
    )


def test_chart_reads_store_written_by_follow(spark, tmp_path, capsys):
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": T0}
    subscriptions_path = write_stream_file(
        tmp_path / "subscriptions", [subscription], SUBSCRIPTION_SCHEMA
    )
    quotes_path = write_stream_file(tmp_path / "quotes", [quote(0)])
    store_path = str(tmp_path / "store")
    main(
        [
            "follow",
            quotes_path,
            subscriptions_path,
            store_path,
            str(tmp_path / "progress"),
        ],
        spark,
    )
    main(["chart", store_path, "--measurement=desk", "--as-of=2024-01-02"], spark)
    assert "0.25" in capsys.readouterr().out


def test_show_reads_store_written_by_monitor(spark, tmp_path, capsys):
    quotes_path = write_stream_file(tmp_path / "quotes", [quote(0, ask=101.0)])
    store_path = str(tmp_path / "store")
    main(
        ["monitor", "alerts", quotes_path, store_path, str(tmp_path / "progress")],
        spark,
    )
    main(["show", store_path], spark)
    assert "raised" in capsys.readouterr().out


@pytest.mark.parametrize(("command", "rows_per_quote"), [("follow", 1), ("monitor", 3)])
def test_time_limits_drop_late_and_future_dated_quotes(
    spark, tmp_path, command, rows_per_quote
):
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": T0}
    subscriptions_path = write_stream_file(
        tmp_path / "subscriptions", [subscription], SUBSCRIPTION_SCHEMA
    )
    quotes_path, store_path, checkpoint_path = (
        str(tmp_path / name) for name in ("quotes", "store", "progress")
    )
    input_args = (
        [quotes_path, subscriptions_path]
        if command == "follow"
        else ["sliding-average", quotes_path]
    )
    for rows in (
        [quote(100), quote(9_000, received_at=at(100))],
        [quote(0), quote(200)],
    ):
        write_stream_file(tmp_path / "quotes", rows)
        limit_args = ["--lateness-seconds=5", "--max-lead-seconds=60"]
        main([command, *input_args, store_path, checkpoint_path, *limit_args], spark)
    assert Store.open(spark, store_path).read().count() == 2 * rows_per_quote


def test_load_captures_preserves_arrival_time_for_monitors(spark, tmp_path):
    partition_dir = tmp_path / "captures" / "capture_date=2024-01-01"
    partition_dir.mkdir(parents=True)
    arrivals = [
        {"symbol": "AAA", "received_at": at(second).isoformat()}
        for second in (1e-6, 99)
    ]
    (partition_dir / "feed.jsonl").write_text("\n".join(map(json.dumps, arrivals)))
    quotes_path = str(tmp_path / "quotes")
    store_path = str(tmp_path / "store")
    main(
        [
            "load-captures",
            str(partition_dir.parent),
            quotes_path,
            str(tmp_path / "loader"),
        ],
        spark,
    )
    main(
        ["monitor", "silences", quotes_path, store_path, str(tmp_path / "monitor")],
        spark,
    )
    assert_same_rows(
        Store.open(spark, store_path).read(), [("AAA", at(1e-6), at(99), 0)]
    )


def run_with_event_log(argv: list[str], events: str) -> None:
    spark = build_session(
        {
            "spark.master": "local[2]",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": events,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    main(argv, spark)
    spark.stop()


def test_compressed_capture_loads_without_buffering_quotes(spark, tmp_path):
    partition_dir = tmp_path / "captures" / "capture_date=2024-01-01"
    quotes_path = str(tmp_path / "quotes")
    partition_dir.mkdir(parents=True)
    lines = "\n".join(json.dumps({"quote_id": quote_id}) for quote_id in range(50))
    (partition_dir / "feed.jsonl.gz").write_bytes(gzip.compress(lines.encode()))
    # Event logging can only be enabled at session startup, so run in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        argv = [
            "load-captures",
            str(partition_dir.parent),
            quotes_path,
            str(tmp_path / "loader"),
        ]
        pool.submit(run_with_event_log, argv, str(tmp_path)).result()
    loaded = read_loaded_quotes(spark, quotes_path).select("quote_id", "capture_date")
    assert_same_rows(loaded, [(quote_id, T0.date()) for quote_id in range(50)])

    [event_log] = tmp_path.glob("local-*")
    events = map(json.loads, event_log.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics) == 0
    )


def test_missing_store_exits_with_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["compact", str(tmp_path / "nowhere")], spark)
    assert "there is no store" in capsys.readouterr().err


def test_every_plan_is_documented():
    docs = (ROOT / "docs" / "plans.md").read_text(encoding="utf-8")
    assert [name for name in discover_plans() if f"| `{name}` |" not in docs] == []


def test_plans_are_listed_and_run_by_name(spark, awkward, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_plans()
    )
    main(["plan", "feed_outages", awkward], spark)
    assert "gap_ns" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["plan", "no_such_plan", awkward], spark)
