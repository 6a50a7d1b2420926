"""Tests for store upserts, compaction and maintenance jobs."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from quotegauge.jobs import dashboard, upkeep
from quotegauge.schemas import (
    POINT_WRITE_SCHEMA,
    SUBSCRIPTION_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    SchemaMismatchError,
)
from quotegauge.sources.batch_ids import BatchIdRegistry
from quotegauge.sources.file_streams import stream_files
from quotegauge.sources.generations import Generations
from quotegauge.sources.store import Store
from quotegauge.streaming.spread_job import start_write_path
from tests.builders import (
    T0,
    at,
    write_stream_file,
    delete_last_commit,
    make_df,
    encode_payload,
    point,
    quote,
    record,
)
from tests.comparison import assert_same_rows, collect_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def write(store, *points):
    points_df = make_df(store.spark, list(points), POINT_WRITE_SCHEMA)
    store.append(points_df)
    return points_df


def assert_points_equal(actual_df, *expected_points):
    assert_same_rows(actual_df, [row.values() for row in expected_points])


def test_new_store_is_empty(store):
    assert store.read().columns == POINT_WRITE_SCHEMA.names
    assert store.read().isEmpty()


def test_opening_store_with_different_schema_raises(spark, store):
    write(store, point(0))
    with pytest.raises(SchemaMismatchError, match="holds"):
        Store(spark, store.path, upkeep.SYMBOL_POINTS)


def test_highest_batch_id_replaces_entire_point(store):
    write(store, point(0, None, size=1, batch=3), point(1))
    write(store, point(0, 0.5, size=9, batch=2), point(0, None, size=1, batch=3))
    assert_points_equal(store.read(), point(0, None, size=1, batch=3), point(1))


def test_last_write_wins_across_writers(spark, store):
    def make_point_df(spread):
        return make_df(spark, [point(0, spread)], POINT_WRITE_SCHEMA)

    write_batch = store.batch_writer()
    other_store = Store(spark, store.path)
    write_batch(make_point_df(1.0), 0)
    other_store.upsert(make_point_df(2.0))
    other_store.upsert(make_point_df(3.0))
    write_batch(make_point_df(4.0), 1)
    assert_points_equal(store.read(), point(0, 4.0, batch=3))


def test_concurrent_upserts_preserve_all_rows(spark, store):
    write(store, point(0))

    def upsert(second):
        return Store(spark, store.path).upsert(
            make_df(spark, [point(second)], POINT_WRITE_SCHEMA)
        )

    with ThreadPoolExecutor(4) as pool:
        batch_ids = list(pool.map(upsert, range(1, 25)))
    assert len(set(batch_ids)) == 24
    assert_same_rows(
        store.read().select("point_time"), [(at(second),) for second in range(25)]
    )


def test_stale_writer_gets_unique_batch_id(spark, tmp_path):
    registry = BatchIdRegistry(spark, str(tmp_path))
    assert [registry.claim_after(last_seen_id) for last_seen_id in (-1, -1, 1, 0)] == [
        0,
        1,
        2,
        3,
    ]


def test_batch_id_sequence_continues_when_registry_is_missing(spark, store, tmp_path):
    points_df = write(store, point(0, batch=41))
    shutil.copytree(
        store.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_batch_ids")
    )
    assert Store.open(spark, str(tmp_path / "copy")).upsert(points_df) == 42


def test_streaming_upsert_exposes_only_latest_version_after_each_batch(
    spark, store, tmp_path
):
    def run_stream():
        stream_df = stream_files(spark, str(tmp_path / "in"), POINT_WRITE_SCHEMA)
        start_write_path(
            stream_df, store, str(tmp_path / "progress")
        ).awaitTermination()

    write_stream_file(
        tmp_path / "in",
        [point(0, 0.1, batch=5), point(1, 0.1, batch=5)],
        POINT_WRITE_SCHEMA,
    )
    run_stream()
    assert_points_equal(store.read(), point(0, 0.1, batch=5), point(1, 0.1, batch=5))
    write_stream_file(
        tmp_path / "in",
        [point(0, 0.2, batch=4), point(1, 0.2, batch=6)],
        POINT_WRITE_SCHEMA,
    )
    run_stream()
    delete_last_commit(tmp_path / "progress")
    run_stream()
    assert_points_equal(store.read(), point(0, 0.1, batch=5), point(1, 0.2, batch=6))


def test_time_range_read_prunes_date_partitions(store, tmp_path):
    write(
        store,
        point(-1),
        point(0),
        point(SECONDS_PER_DAY - 1),
        point(SECONDS_PER_DAY),
        point(3 * SECONDS_PER_DAY),
    )
    for day in ("2023-12-31", "2024-01-04"):
        [file] = tmp_path.glob(f"store/*/date={day}/*.parquet")
        # Corrupt the file so the test fails if its partition is read.
        file.write_bytes(b"not parquet")
    assert_points_equal(
        store.read(T0, at(SECONDS_PER_DAY)), point(0), point(SECONDS_PER_DAY - 1)
    )


def test_compaction_keeps_points_at_retention_cutoff_and_is_idempotent(store):
    write(
        store,
        point(-1),
        point(0, 0.1),
        point(0, 0.2, batch=1),
        point(40 * SECONDS_PER_DAY),
        point(40 * SECONDS_PER_DAY),
    )
    for _ in range(2):
        upkeep.compact_and_expire(store, T0 + timedelta(days=30))
        assert_points_equal(
            store.versions(), point(0, 0.2, batch=1), point(40 * SECONDS_PER_DAY)
        )


def test_superseded_generations_are_safe_to_delete(store):
    write(store, point(0))
    store.compact()
    write(store, point(1))
    for generation_dir in upkeep.compact_and_expire(store, T0):
        shutil.rmtree(generation_dir)
    assert_points_equal(store.versions(), point(0), point(1))
    assert store.generations.superseded() == []


def test_write_during_compaction_is_preserved(store, monkeypatch):
    write(store, point(0), point(1))

    def write_then_resolve(snapshot):
        monkeypatch.undo()
        write(store, point(1, 0.9, batch=1))
        return store.resolve(snapshot)

    monkeypatch.setattr(store, "resolve", write_then_resolve)
    store.compact()
    assert_points_equal(store.read(), point(0), point(1, 0.9, batch=1))


def test_write_to_generation_superseded_by_compaction_is_preserved(store, monkeypatch):
    write(store, point(0))

    def get_current_dir_then_compact(generations):
        monkeypatch.undo()
        generation_dir = generations.current()
        store.compact()
        return generation_dir

    monkeypatch.setattr(Generations, "current", get_current_dir_then_compact)
    write(store, point(1))
    assert_points_equal(store.versions(), point(0), point(1))


def test_interrupted_rewrite_leaves_previous_generation_readable(store):
    write(store, point(0), point(1))

    def write_then_fail(generation_dir):
        store.read().limit(1).write.parquet(generation_dir)
        raise OSError("interrupted")

    with pytest.raises(OSError, match="interrupted"):
        store.generations.publish(write_then_fail)
    write(store, point(2))
    assert_points_equal(store.read(), point(0), point(1), point(2))
    store.compact()
    assert_points_equal(store.versions(), point(0), point(1), point(2))


def test_backfill_overwrites_previous_backfill(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), upkeep.SYMBOL_POINTS)
    quotes_path = write_stream_file(
        tmp_path / "quotes", [quote(0), quote(7), quote(7, symbol=None)]
    )
    upkeep.backfill(spark, quotes_path, store)
    upkeep.backfill(spark, quotes_path, store, window_seconds=60)
    assert collect_rows(store.versions().select("point_time", "sample_size")) == [
        (T0, 2)
    ]


def test_backfill_reports_missing_columns_and_type_mismatches(spark, store, tmp_path):
    invalid_df = (
        make_df(spark, [quote(0)]).drop("tape").withColumn("ts_ns", lit("noon"))
    )
    invalid_df.write.parquet(str(tmp_path / "quotes"))
    with pytest.raises(
        SchemaMismatchError, match="tape .* missing; ts_ns .* bigint but is string"
    ):
        upkeep.backfill(spark, str(tmp_path / "quotes"), store)
    assert not store.generations.exist()


def test_merge_is_idempotent(spark, store):
    write(store, point(0, 9.0, batch=7), point(2, 9.0, batch=7))
    quotes = [quote(0, ask=None), quote(1), quote(2, symbol="BBB")]
    records_df = make_df(
        spark, [record(encode_payload(row)) for row in quotes], TOPIC_RECORD_SCHEMA
    )
    outcomes_df = upkeep.get_merge_outcomes(
        store, upkeep.merge_records(store, records_df, "AAA", "desk")
    )
    expected = [
        (at(0), None, "replaced"),
        (at(1), 0.25, "inserted"),
        (at(2), 9.0, "kept"),
    ]
    assert_same_rows(
        outcomes_df.select("point_time", "avg_spread", "outcome"), expected
    )
    upkeep.merge_records(store, records_df, "AAA", "desk")
    assert_same_rows(store.read().drop("batch_id"), outcomes_df.drop("outcome"))


def test_repair_inserts_only_missing_points_and_is_idempotent(spark, store):
    write(store, point(0, None))
    quotes_df = make_df(spark, [quote(0), quote(1)])
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": T0}
    subscriptions_df = make_df(spark, [subscription], SUBSCRIPTION_SCHEMA)
    assert collect_rows(upkeep.repair(store, quotes_df, subscriptions_df)) == [
        ("desk", at(1), 0.25, 0.25, 0.25, 1)
    ]
    assert upkeep.repair(store, quotes_df, subscriptions_df).isEmpty()
    assert_points_equal(store.read(), point(0, None), point(1, 0.25, batch=1))


def test_repair_prunes_date_partitions(spark, store, tmp_path):
    write(store, point(-1, batch=7))
    [file] = tmp_path.glob("store/*/date=*/*.parquet")
    # Corrupt the file so the test fails if its partition is read.
    file.write_bytes(b"not parquet")
    subscription = {"measurement": "desk", "symbol": "AAA", "started_at": T0}
    subscriptions_df = make_df(spark, [subscription], SUBSCRIPTION_SCHEMA)
    assert (
        upkeep.repair(store, make_df(spark, [quote(0)]), subscriptions_df).count() == 1
    )
    assert_points_equal(store.read(T0), point(0, 0.25, batch=8))


def test_rollup_recomputes_changed_hours_and_preserves_expired_hours(
    spark, store, tmp_path
):
    rollup = Store(spark, str(tmp_path / "hourly"), upkeep.HOURLY_ROLLUP)
    initial_points = [
        point(0, 1.0),
        point(1, 2.0),
        point(SECONDS_PER_DAY, 9.0),
        point(SECONDS_PER_DAY + 1, 3.0),
        point(SECONDS_PER_DAY + 3_600),
    ]
    upkeep.refresh_rollup(store, rollup, write(store, *initial_points))
    upkeep.compact_and_expire(store, at(31 * SECONDS_PER_DAY))
    updates_df = write(
        store, point(SECONDS_PER_DAY, 1.0, batch=1), point(2, 7.0, batch=1)
    )
    upkeep.refresh_rollup(store, rollup, updates_df, frozen_before=at(SECONDS_PER_DAY))
    assert_same_rows(
        rollup.read().select("hour_start", "n_points", "max_spread", "batch_id"),
        [
            (T0, 2, 2.0, 0),
            (at(SECONDS_PER_DAY), 2, 3.0, 1),
            (at(SECONDS_PER_DAY + 3_600), 1, 0.5, 0),
        ],
    )


def test_dashboard_reads_store_and_excludes_expired_points(spark, store, tmp_path):
    write(
        store,
        point(-1, 100.0),
        point(0, 1.0),
        point(14, 2.0),
        point(15, 4.0),
        point(16, None),
    )
    path = str(tmp_path / "store")
    as_of = T0 + timedelta(days=30)
    smoothed_df = dashboard.smoothed_view(
        spark, path, as_of, "desk", ["avg_spread"]
    ).drop("metric")
    assert_same_rows(
        smoothed_df,
        [(T0, 1.0, 1.0, 1.5), (at(14), 2.0, 1.5, 1.5), (at(15), 4.0, 3.0, 4.0)],
    )
    raw_df = dashboard.raw_view(spark, path, "desk", ["sample_size"], at(14), at(15))
    assert collect_rows(raw_df) == [(at(14), "sample_size", 1.0)]
    with pytest.raises(ValueError, match="metrics"):
        dashboard.raw_view(spark, path, "desk", ["median_spread"])
