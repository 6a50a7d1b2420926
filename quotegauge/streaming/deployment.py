"""Run ingestion and the spread job together from a single configuration."""

import logging
import os
import time
import tomllib
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotegauge import defaults
from quotegauge.functions.clock import HOUR
from quotegauge.jobs.retention import READER_GRACE_PERIOD, purge
from quotegauge.sources.feeds import Feed
from quotegauge.sources.remote import Outbox, RemoteStore
from quotegauge.sources.store import Store
from quotegauge.sources.topics import FolderTopic, KafkaTopic, Topic
from quotegauge.streaming.ingestion import start_ingestion
from quotegauge.streaming.launch import UpsertSink
from quotegauge.streaming.spread_job import SpreadJobConfig, start_clock_quarantine

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention settings for a deployment's store; see :func:`~quotegauge.jobs.retention.purge`."""

    days: float = defaults.RETENTION.days
    every_seconds: float = HOUR
    grace_seconds: float = READER_GRACE_PERIOD.total_seconds()

    def apply(self, store: Store) -> None:
        retention = timedelta(days=self.days)
        grace_period = timedelta(seconds=self.grace_seconds)
        purge(store, datetime.now(timezone.utc), retention, grace_period)


def _report_late_rows(query: StreamingQuery, last_reported_id: int) -> int:
    """Log watermark drops in batches after ``last_reported_id``, and return the last ID logged."""
    for progress in query.recentProgress:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and progress.batchId > last_reported_id:
            log.warning(
                "batch %d: dropped %d groups of late quotes",
                progress.batchId,
                num_dropped,
            )
            last_reported_id = progress.batchId
    return last_reported_id


@dataclass(frozen=True)
class Deployment:
    """The source, topic, sink and job configuration for one symbol's pipeline.

    ``quarantine`` is the table for records that exceed the job's ``max_lead_seconds``.
    """

    symbol: str
    feed: Feed
    topic: Topic
    store: UpsertSink
    progress: str
    job: SpreadJobConfig = SpreadJobConfig()
    quarantine: str | None = None
    retention: RetentionPolicy | None = None

    def __post_init__(self) -> None:
        if (self.job.max_lead_seconds is None) != (self.quarantine is None):
            raise ValueError("max_lead_seconds and quarantine must be set together")
        if self.retention and not isinstance(self.store, Store):
            raise ValueError(
                "retention applies to a store of files; a remote one has its own"
            )

    def run(self, spark: SparkSession, every: str | None = None) -> None:
        """Process all available data, or keep running with ``every`` as the trigger interval.

        When one query terminates, the others are stopped too. The next call resumes from their
        checkpoints and processes any data that arrived in between.
        """
        with ExitStack() as stack:
            queries = []

            def track_query(query: StreamingQuery) -> None:
                queries.append(query)
                stack.callback(query.stop)
                if every is None:
                    query.awaitTermination()

            feed = self.feed.stream(spark)
            topic = self.topic
            checkpoint_dir = self.progress
            track_query(
                start_ingestion(
                    feed, self.symbol, topic, f"{checkpoint_dir}/ingest", every
                )
            )
            if self.quarantine:
                table = self.quarantine
                quarantine_checkpoint = f"{checkpoint_dir}/quarantine"
                track_query(
                    start_clock_quarantine(
                        spark, topic, table, quarantine_checkpoint, self.job, every
                    )
                )
            track_query(
                self.job.start(
                    topic.subscribe(spark),
                    self.store,
                    f"{checkpoint_dir}/spreads",
                    every,
                )
            )
            self._watch(queries)

    def _watch(self, queries: list[StreamingQuery]) -> None:
        """Log dropped late rows and apply retention until a query ends; raise its error, if any."""
        last_reported_id = -1
        next_purge = time.monotonic()
        while True:
            terminated = [query for query in queries if not query.isActive]
            for query in terminated:
                query.awaitTermination()
            if self.job.lateness_seconds is not None:
                last_reported_id = _report_late_rows(queries[-1], last_reported_id)
            if (
                self.retention
                and time.monotonic() >= next_purge
                and self.store.generations.exist()
            ):
                self.retention.apply(self.store)
                next_purge = time.monotonic() + self.retention.every_seconds
            if terminated:
                return
            queries[-1].awaitTermination(_POLL_INTERVAL_SECONDS)


def _resolve_env_vars(value: Any) -> Any:
    """Recursively replace each ``{env = "NAME"}`` with the value of that environment variable."""
    if not isinstance(value, Mapping):
        return value
    if set(value) == {"env"}:
        if value["env"] not in os.environ:
            raise ValueError(
                f"the settings need the environment variable {value['env']}"
            )
        return os.environ[value["env"]]
    return {key: _resolve_env_vars(item) for key, item in value.items()}


def _build_sink(spark: SparkSession, settings: Mapping[str, Any]) -> UpsertSink:
    if "url" in settings:
        return RemoteStore(**settings)
    if "outbox" in settings:
        return Outbox(settings["outbox"])
    return Store(spark, **settings)


def load_deployment(spark: SparkSession, settings_file: str) -> Deployment:
    """Load a deployment from a TOML file like those in ``examples/``."""
    settings = _resolve_env_vars(
        tomllib.loads(Path(settings_file).read_text(encoding="utf-8"))
    )
    try:
        topic_settings = settings["topic"]
        components = {
            "feed": Feed(**settings["feed"]),
            "topic": (
                KafkaTopic(**topic_settings)
                if "servers" in topic_settings
                else FolderTopic(**topic_settings)
            ),
            "store": _build_sink(spark, settings["store"]),
            "job": SpreadJobConfig(**settings.get("job", {})),
            "retention": (
                RetentionPolicy(**settings["retention"])
                if "retention" in settings
                else None
            ),
        }
        return Deployment(**(settings | components))
    except KeyError as error:
        raise ValueError(f"{settings_file} lacks the section {error}") from error
    except TypeError as error:
        raise ValueError(
            f"{settings_file} has an unknown or missing setting: {error}"
        ) from error
