"""Merge-on-read upserts on plain Parquet: append every row version and deduplicate on read."""

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from quotegauge.functions.clock import as_utc, utc_date
from quotegauge.operators.versions import filter_time_range, get_latest_versions
from quotegauge.schemas import (
    METRICS_DDL,
    POINT_KEY,
    POINT_WRITE_SCHEMA,
    SchemaMismatchError,
    enforce_schema,
)
from quotegauge.session import PARQUET_SETTINGS, use_default_settings
from quotegauge.sources import filesystem
from quotegauge.sources.batch_ids import BatchIdRegistry
from quotegauge.sources.generations import Generations
from quotegauge.sources.tables import create_empty_df

BatchWriter = Callable[[DataFrame, int], None]

_DATE_COL = "date"
_LAYOUT_FILE = "_layout.json"
# Marks a generation as deduplicated by key, including the older partitions it references.
_COMPACTED_MARKER = "_COMPACTED"


@dataclass(frozen=True)
class StoreLayout:
    """A store's schema, primary key, and the key's timestamp column used to partition by date."""

    columns: str
    key: tuple[str, ...]
    time: str | None = None


POINTS_LAYOUT = StoreLayout(
    f"measurement string, point_time timestamp, {METRICS_DDL}", POINT_KEY, "point_time"
)


def _read_layout(spark: SparkSession, path: str) -> StoreLayout | None:
    if not filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return None
    fields = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    return StoreLayout(fields["columns"], tuple(fields["key"]), fields["time"])


def _parse_partition_date(folder: str) -> date | None:
    try:
        return date.fromisoformat(folder.rpartition(f"/{_DATE_COL}=")[2])
    except ValueError:
        return None


def _partition_overlaps_range(
    day: date | None, since: datetime | None, until: datetime | None = None
) -> bool:
    start_date = as_utc(since or datetime.min).date()
    end_date = as_utc(until or datetime.max).date()
    return day is None or start_date <= day <= end_date


@contextmanager
def _isolated_staging_options(
    spark: SparkSession, folder: str
) -> Iterator[dict[str, str]]:
    """Yield write options that give an append its own staging directory.

    By default concurrent appends share one staging directory, and the first to finish deletes it.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    staging_dir = f"{folder}/_temporary/{attempt_id}"
    filesystem.ensure_dir(spark, staging_dir)
    try:
        yield {
            "mapreduce.job.application.attempt.id": str(attempt_id),
            "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
        }
    finally:
        filesystem.remove_own(spark, staging_dir)


class Store:
    """A keyed table in which the row with the highest ``batch_id`` fully replaces older versions.

    Write cost depends on batch size, not store size, and writing a batch is idempotent as seen
    by :meth:`read`. Concurrent writers are supported, and the write that starts last wins. Only
    one compaction may run at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: StoreLayout = POINTS_LAYOUT
    ):
        """Open the store at ``path``. If it doesn't exist, the first write creates it."""
        stored_layout = _read_layout(spark, path)
        if stored_layout not in (None, layout):
            raise SchemaMismatchError(
                f"the store at {path} holds {stored_layout}, not {layout}"
            )
        self.spark = spark
        self.path = path
        self.layout = layout
        self.generations = Generations(spark, path)
        self.schema = StructType.fromDDL(f"{layout.columns}, batch_id bigint")
        self._batch_ids = BatchIdRegistry(spark, f"{path}/_batch_ids")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Store":
        """Open an existing store using its saved layout."""
        layout = _read_layout(spark, path)
        if layout is None:
            raise FileNotFoundError(f"there is no store at {path}")
        return cls(spark, path, layout)

    def _data_folders(self, generation: str) -> list[str]:
        if self.layout.time is None:
            return [generation]
        names = filesystem.list_dir(self.spark, generation)
        partition_dirs = [
            f"{generation}/{name}" for name in names if name.startswith(f"{_DATE_COL}=")
        ]
        return partition_dirs + self.generations.kept_by(generation)

    def _folders_by_date(
        self, generations: Iterable[str]
    ) -> dict[date | None, list[str]]:
        folders = defaultdict(list)
        for generation in generations:
            for folder in self._data_folders(generation):
                folders[_parse_partition_date(folder)].append(folder)
        return dict(folders)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _scan(self, partition_filter: Callable[[date | None], bool]) -> DataFrame:
        folders_by_date = self._folders_by_date(self.generations.live())
        selected_dates = filter(partition_filter, folders_by_date)
        return self._read_folders(
            [path for day in selected_dates for path in folders_by_date[day]]
        )

    def _require_time(self, *bounds: datetime | None) -> None:
        if self.layout.time is None and any(bounds):
            raise ValueError(f"the rows of the store at {self.path} have no time")

    def versions(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return all row versions in ``[since, until)``, pruning other date partitions."""
        self._require_time(since, until)
        df = self._scan(lambda day: _partition_overlaps_range(day, since, until))
        return filter_time_range(df, since, until, self.layout.time)

    def versions_on(self, dates: Iterable[date]) -> DataFrame:
        """Return all row versions in the given UTC date partitions."""
        return self._scan(set(dates).__contains__)

    def rows_on_disk(self) -> DataFrame:
        """Return the rows of every data file on disk, including superseded files."""
        if not self.generations.exist():
            return self._read_folders([])
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate ``versions`` to the latest version of each key."""
        return get_latest_versions(versions, self.layout.key)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the latest version of each key with a timestamp in ``[since, until)``."""
        return self.resolve(self.versions(since, until))

    def _note_ids(self, versions: DataFrame) -> None:
        self._batch_ids.note(
            versions.agg(coalesce(F.max("batch_id"), lit(-1))).first()[0]
        )

    def _greatest_id(self) -> int:
        max_batch_id = self._batch_ids.greatest()
        if max_batch_id is None and self.generations.exist():
            # If the store was copied without its batch ID registry, rebuild it with one scan.
            self._note_ids(self.versions())
            max_batch_id = self._batch_ids.greatest()
        return -1 if max_batch_id is None else max_batch_id

    def _write(self, versions: DataFrame, folder: str) -> None:
        df = enforce_schema(versions, self.schema)
        partition_cols = []
        layout_file = f"{self.path}/{_LAYOUT_FILE}"
        if not filesystem.exists(self.spark, layout_file):
            filesystem.write_text(
                self.spark, layout_file, json.dumps(asdict(self.layout))
            )
        filesystem.ensure_dir(self.spark, folder)
        if self.layout.time:
            df = df.withColumn(_DATE_COL, utc_date(self.layout.time))
            partition_cols = [_DATE_COL]
        # Rebalance to avoid small files and to split skewed date partitions across tasks.
        output_df = df.hint("rebalance", *partition_cols)
        output_df = output_df.sortWithinPartitions(*partition_cols, *self.layout.key)
        with (
            use_default_settings(versions.sparkSession, PARQUET_SETTINGS),
            _isolated_staging_options(self.spark, folder) as options,
        ):
            output_df.write.options(**options).parquet(
                folder, mode="append", partitionBy=partition_cols
            )

    def _append(self, versions: DataFrame) -> None:
        written_folder = None
        # Repeat the write if a compaction started during it, as the compaction may have missed it.
        while (folder := self.generations.current()) != written_folder:
            self._write(versions, folder)
            written_folder = folder

    def append(self, versions: DataFrame) -> None:
        """Append rows that already have a ``batch_id``, in any order."""
        max_batch_id = self._greatest_id()
        self._note_ids(
            enforce_schema(versions, self.schema).filter(col("batch_id") > max_batch_id)
        )
        self._append(versions)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert a batch with one row per key and return its ID, by default a new highest ID."""
        max_batch_id = self._greatest_id()
        if batch_id is None:
            batch_id = self._batch_ids.claim_after(max_batch_id)
        elif batch_id > max_batch_id:
            self._batch_ids.note(batch_id)
        self._append(df.withColumn("batch_id", lit(batch_id).cast("long")))
        return batch_id

    def replace(self, versions: DataFrame) -> None:
        """Overwrite the store with ``versions``. Readers see the old data until the commit."""

        def write_generation(folder: str) -> None:
            self._write(versions, folder)
            self._note_ids(self._read_folders(self._data_folders(folder)))

        self.generations.publish(write_generation)

    def _settled_dates(
        self, generations: list[str], since: datetime | None
    ) -> set[date]:
        """Return the compacted date partitions that have no new writes and no expired rows."""
        if not generations or not filesystem.exists(
            self.spark, f"{generations[0]}/{_COMPACTED_MARKER}"
        ):
            return set()
        compacted, appended = map(
            self._folders_by_date, (generations[:1], generations[1:])
        )
        unchanged = {
            day for day in compacted if day and _partition_overlaps_range(day, since)
        } - appended.keys()
        cutoff_date = since and as_utc(since).date()
        if cutoff_date in unchanged:
            cutoff_partition = self._read_folders(compacted[cutoff_date])
            if not filter_time_range(
                cutoff_partition, None, since, self.layout.time
            ).isEmpty():
                unchanged.remove(cutoff_date)
        return unchanged

    def compact(self, since: datetime | None = None) -> dict[date | None, str]:
        """Drop superseded versions and rows before ``since``. Concurrent writes are safe.

        Only partitions with new writes, and the one split by ``since``, are rewritten. Returns
        the action taken for each date: ``compacted``, ``untouched`` or ``dropped``.
        """
        self._require_time(since)
        actions = {}

        def rewrite_partitions(folder: str) -> list[str]:
            # Skip the last generation, which was just opened and stays open for appends.
            sealed = self.generations.live()[:-1]
            folders = self._folders_by_date(sealed)
            unchanged = self._settled_dates(sealed, since)
            changed = [
                day
                for day in folders.keys() - unchanged
                if _partition_overlaps_range(day, since)
            ]
            df = self._read_folders([path for day in changed for path in folders[day]])
            self._write(
                self.resolve(filter_time_range(df, since, None, self.layout.time)),
                folder,
            )
            filesystem.write_text(self.spark, f"{folder}/{_COMPACTED_MARKER}", "")
            actions.update(dict.fromkeys(folders, "dropped"))
            actions.update(dict.fromkeys(unchanged, "untouched"))
            actions.update(dict.fromkeys(self._folders_by_date([folder]), "compacted"))
            return sorted(path for day in unchanged for path in folders[day])

        self.generations.publish(rewrite_partitions, divert_appends=True)
        return actions

    def batch_writer(self) -> BatchWriter:
        """Return a ``foreachBatch`` function that upserts each batch as the latest version.

        The store assigns the batch IDs. A stream's own IDs start at zero, so existing rows would
        take precedence over its writes.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            self.upsert(batch_df)

        return upsert_batch


def read_point_writes(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read the point writes in a time range from a store or a plain Parquet write log."""
    if _read_layout(spark, path) is not None:
        return enforce_schema(
            Store.open(spark, path).versions(since, until), POINT_WRITE_SCHEMA
        )
    return filter_time_range(
        spark.read.schema(POINT_WRITE_SCHEMA).parquet(path), since, until
    )
