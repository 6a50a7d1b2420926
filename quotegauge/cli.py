"""Run the library's jobs and plans from the command line."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime, timedelta, timezone
from functools import partial
from threading import Thread

from pyspark.sql import DataFrame, SparkSession

from quotegauge import defaults
from quotegauge.jobs import dashboard, transfer, upkeep
from quotegauge.operators.quotes import is_future_dated
from quotegauge.plans.catalog import discover_plans
from quotegauge.schemas import (
    METRICS,
    POINT_LINE_SCHEMA,
    POINT_WRITE_SCHEMA,
    QUOTE_SCHEMA,
    SUBSCRIPTION_SCHEMA,
    enforce_schema,
)
from quotegauge.session import build_session
from quotegauge.sources.feeds import Feed
from quotegauge.sources.store import Store
from quotegauge.streaming import alerts, live_tables, silences
from quotegauge.streaming.archive import start_archive
from quotegauge.streaming.deployment import load_deployment
from quotegauge.streaming.ingestion import run_capture_loader
from quotegauge.streaming.spread_job import (
    SUBSCRIPTION_POINTS,
    start_replay,
    start_subscription_job,
)

_MAX_DISPLAY_ROWS = 40

_MONITORS = {
    "latest-quotes": (live_tables.start_latest_quotes, live_tables.LATEST_QUOTES),
    "sliding-average": (
        live_tables.start_sliding_average,
        live_tables.SLIDING_AVERAGES,
    ),
    "alerts": (alerts.start_wide_spread_alerts, alerts.ALERTS_LAYOUT),
    "silences": (silences.start_silence_monitor, silences.SILENCES),
}

# Every command is a function below. Its parameters after ``spark`` become arguments, positional
# unless they have a default, and are described here by name.
_ARGUMENTS = {
    "archive": {"help": "folder of the quote archive"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the present, for retention (default: now)",
    },
    "captures": {"help": "folder of capture_date=YYYY-MM-DD folders of JSON lines"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 second'"
    },
    "export": {"help": "folder of the export"},
    "folder": {"help": "folder of the recorded tables"},
    "hourly": {"help": "folder of the hourly table"},
    "kind": {"choices": list(_MONITORS)},
    "lateness_seconds": {
        "type": int,
        "help": "drop later quotes, which bounds the state",
    },
    "lines": {"help": "Parquet table of line_id and line_text"},
    "max_lead_seconds": {
        "type": int,
        "help": "skip quotes timed this long after their arrival",
    },
    "measurement": {"help": "name of the series"},
    "metrics": {"nargs": "+", "choices": METRICS},
    "name": {"help": "name of a plan, as listed by the plans command"},
    "output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "period_seconds": {"type": int, "help": "length of the smoothing period"},
    "progress": {"help": "folder in which this job saves its progress"},
    "quarantine": {"help": "folder for rejected lines"},
    "quotes": {"help": "Parquet table of quotes"},
    "retention_days": {"type": int},
    "settings": {"help": "TOML file that describes the deployment"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC unless it has an offset",
    },
    "store": {"help": "folder of the store"},
    "subscriptions": {"help": "Parquet table of subscriptions"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "ISO time at which the range ends",
    },
    "window_seconds": {"type": int, "help": "length of a window"},
}


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        result.write.parquet(output)


def _read_quote_stream(
    spark: SparkSession, quotes: str, max_lead_seconds: int | None
) -> DataFrame:
    feed = Feed(quotes).stream(spark)
    if max_lead_seconds is None:
        return feed
    return feed.filter(~is_future_dated("received_at", max_lead_seconds))


def run(spark: SparkSession, settings: str, every: str | None = None) -> None:
    """Run ingestion and the spread job together."""
    load_deployment(spark, settings).run(spark, every)


def follow(
    spark: SparkSession,
    quotes: str,
    subscriptions: str,
    store: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int | None = None,
    max_lead_seconds: int | None = None,
) -> None:
    """Keep the points of many subscriptions from one growing Parquet folder of feed quotes."""
    followed = enforce_schema(spark.read.parquet(subscriptions), SUBSCRIPTION_SCHEMA)
    feed = _read_quote_stream(spark, quotes, max_lead_seconds)
    points = Store(spark, store, SUBSCRIPTION_POINTS)
    query = start_subscription_job(
        feed, followed, points, progress, lateness_seconds, every
    )
    query.awaitTermination()


def replay(
    spark: SparkSession,
    settings: str,
    since: datetime,
    store: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Start the spread job afresh from a moment in the deployment's topic, into a new store."""
    deployment = load_deployment(spark, settings)
    fresh = Store(spark, store)
    query = start_replay(
        spark, deployment.topic, since, fresh, progress, deployment.job, every
    )
    query.awaitTermination()


def archive_topic(
    spark: SparkSession,
    settings: str,
    archive: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Archive the deployment's topic as typed quotes, and quarantine what can't be used."""
    topic = load_deployment(spark, settings).topic
    start_archive(spark, topic, archive, progress, every).awaitTermination()


def load_captures(
    spark: SparkSession,
    captures: str,
    quotes: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Append new capture files to a quote table."""
    run_capture_loader(spark, captures, quotes, progress, every)


def monitor(
    spark: SparkSession,
    kind: str,
    quotes: str,
    store: str,
    progress: str,
    every: str | None = None,
    lateness_seconds: int | None = None,
    max_lead_seconds: int | None = None,
) -> None:
    """Keep a live table over a growing Parquet folder of feed quotes."""
    start, layout = _MONITORS[kind]
    if lateness_seconds is not None:
        if "lateness_seconds" not in inspect.signature(start).parameters:
            raise ValueError(
                f"{kind} keeps one row of state per symbol, and takes no lateness"
            )
        start = partial(start, lateness_seconds=lateness_seconds)
    feed = _read_quote_stream(spark, quotes, max_lead_seconds)
    start(feed, Store(spark, store, layout), progress, every=every).awaitTermination()


def backfill(
    spark: SparkSession,
    quotes: str,
    store: str,
    window_seconds: int = defaults.WINDOW_SECONDS,
) -> None:
    """Rebuild a store of every symbol's points from recorded quotes."""
    upkeep.backfill(
        spark, quotes, Store(spark, store, upkeep.SYMBOL_POINTS), window_seconds
    )


def repair(spark: SparkSession, quotes: str, subscriptions: str, store: str) -> None:
    """Add the points that recorded quotes call for and the store lacks."""
    recorded = enforce_schema(spark.read.parquet(quotes), QUOTE_SCHEMA)
    followed = enforce_schema(spark.read.parquet(subscriptions), SUBSCRIPTION_SCHEMA)
    print(
        f"added {upkeep.repair(Store.open(spark, store), recorded, followed).count()} points"
    )


def compact(
    spark: SparkSession,
    store: str,
    as_of: datetime | None = None,
    retention_days: int = defaults.RETENTION.days,
) -> None:
    """Rewrite a store's changed dates without old versions, and expire old points."""
    now = as_of or datetime.now(timezone.utc)
    retention = timedelta(days=retention_days)
    for folder in upkeep.compact_and_expire(Store.open(spark, store), now, retention):
        print(f"no longer read: {folder}")


def rollup(spark: SparkSession, store: str, hourly: str, since: datetime) -> None:
    """Refresh the hourly table for the hours that begin at or after a moment within retention."""
    points = Store.open(spark, store)
    table = Store(spark, hourly, upkeep.HOURLY_ROLLUP)
    upkeep.refresh_rollup(points, table, points.versions(since), frozen_before=since)


def show(
    spark: SparkSession,
    store: str,
    since: datetime | None = None,
    output: str | None = None,
) -> None:
    """Show the current rows of a store of any kind."""
    _show_or_write(Store.open(spark, store).read(since), output)


def export_lines(spark: SparkSession, store: str, export: str) -> None:
    """Write a store's points as lines of text."""
    points = enforce_schema(Store.open(spark, store).read(), POINT_WRITE_SCHEMA)
    print(f"lines: {transfer.export_lines(points, export)}")


def import_lines(spark: SparkSession, lines: str, store: str, quarantine: str) -> None:
    """Restore a store from numbered lines of text."""
    dump = enforce_schema(spark.read.parquet(lines), POINT_LINE_SCHEMA)
    print(
        f"rejected lines: {transfer.import_lines(dump, Store(spark, store), quarantine)}"
    )


def values(
    spark: SparkSession,
    store: str,
    measurement: str = defaults.MEASUREMENT,
    metrics: Sequence[str] = METRICS,
    since: datetime | None = None,
    until: datetime | None = None,
    output: str | None = None,
) -> None:
    """Show a measurement's metrics as they are stored, over a range of time."""
    view = dashboard.raw_view(spark, store, measurement, metrics, since, until)
    _show_or_write(view.orderBy("point_time", "metric"), output)


def chart(
    spark: SparkSession,
    store: str,
    measurement: str = defaults.MEASUREMENT,
    metrics: Sequence[str] = METRICS,
    as_of: datetime | None = None,
    period_seconds: int = defaults.SMOOTHING_SECONDS,
    output: str | None = None,
) -> None:
    """Show a measurement's metrics, raw and smoothed."""
    now = as_of or datetime.now(timezone.utc)
    view = dashboard.smoothed_view(
        spark, store, now, measurement, metrics, period_seconds
    )
    _show_or_write(view.orderBy("point_time", "metric"), output)


def plan(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> None:
    """Run a plan over a folder of recorded tables."""
    _show_or_write(discover_plans()[name](spark, folder), output)


_COMMANDS = (
    run,
    follow,
    replay,
    archive_topic,
    load_captures,
    monitor,
    backfill,
    repair,
    compact,
    rollup,
    show,
    export_lines,
    import_lines,
    values,
    chart,
    plan,
)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotegauge", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(metavar="command", required=True)
    for command in _COMMANDS:
        title = command.__name__.replace("_", "-")
        own = commands.add_parser(
            title, help=_summary(command), description=_summary(command)
        )
        own.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                own.add_argument(name, **_ARGUMENTS[name])
            else:
                flag = "--" + name.replace("_", "-")
                own.add_argument(flag, default=parameter.default, **_ARGUMENTS[name])
    commands.add_parser("plans", help="List the plans.").set_defaults(command=None)
    return parser


@contextmanager
def _stop_streams_on_signal(spark: SparkSession) -> Iterator[None]:
    """Let Ctrl-C or a termination signal stop the running streams, so the command just returns."""

    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    def handle(*_: object) -> None:
        # The interrupted thread is in the middle of a call to the JVM, and can't make another.
        Thread(target=stop_streams).start()

    before = {
        number: signal.signal(number, handle)
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, in a new session unless one is given."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    settings = {
        key: value
        for key, _, value in (s.partition("=") for s in arguments.pop("conf"))
    }
    if command is None:
        for name, function in discover_plans().items():
            print(f"{name:32}{_summary(function)}")
        return
    if command is plan and arguments["name"] not in discover_plans():
        parser.error(f"there is no plan named {arguments['name']}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quotegauge").setLevel(logging.INFO)
    spark = spark or build_session(settings)
    try:
        with (
            _stop_streams_on_signal(spark) if arguments.get("every") else nullcontext()
        ):
            command(spark, **arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"quotegauge: {error}\n")
