"""Check that a purge compacts only changed partitions and deletes only files this run wrote."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from quotegauge.jobs.retention import purge
from quotegauge.schemas import POINT_WRITE_SCHEMA
from quotegauge.sources import filesystem
from quotegauge.sources.store import Store
from tests.builders import T0, at, make_df, point
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86_400
NO_GRACE_PERIOD = timedelta(0)
POINTS = [
    point(day * SECONDS_PER_DAY + second, batch=1)
    for day in range(4)
    for second in (10, 20)
]


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with two points per day for four days, with two versions of each point."""
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.append(
        make_df(
            spark,
            [*POINTS, *({**row, "batch_id": 0} for row in POINTS)],
            POINT_WRITE_SCHEMA,
        )
    )
    return seeded_store


def get_file_mtimes(store: Store, date_glob: str = "*") -> dict[Path, int]:
    files = Path(store.path).glob(f"*/date={date_glob}/*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def assert_points_equal(actual_df, expected_points):
    assert_same_rows(actual_df, [row.values() for row in expected_points])


def test_purge_rewrites_only_changed_partitions_and_reclaims_space(spark, store):
    purge(store, T0, grace=NO_GRACE_PERIOD)
    mtimes_before = get_file_mtimes(store, "2024-01-03")
    updated_point = point(3 * SECONDS_PER_DAY + 20, 9.0, batch=2)
    store.append(make_df(spark, [updated_point], POINT_WRITE_SCHEMA))
    result = purge(store, at(31 * SECONDS_PER_DAY + 20), grace=NO_GRACE_PERIOD)
    actions = [action for _, action in sorted(result.actions.items())]
    assert actions == ["dropped", "compacted", "untouched", "compacted"]
    assert get_file_mtimes(store, "2024-01-03") == mtimes_before
    assert result.bytes_after < result.bytes_before and not result.left
    assert_points_equal(store.rows_on_disk(), [*POINTS[3:-1], updated_point])


def test_purge_skips_cutoff_partition_without_expired_points(store):
    purge(store, T0, grace=NO_GRACE_PERIOD)
    assert set(purge(store, at(30 * SECONDS_PER_DAY + 10)).actions.values()) == {
        "untouched"
    }


def test_purge_retains_files_for_readers_during_grace_period(store):
    snapshot_df = store.read()
    assert purge(store, at(99 * SECONDS_PER_DAY)).left
    assert_points_equal(snapshot_df, POINTS)
    assert store.read().isEmpty()


def test_purge_reports_previous_run_directories_without_deleting_them(
    spark, store, tmp_path
):
    existing_store = Store.open(
        spark, str(shutil.copytree(store.path, tmp_path / "inherited"))
    )
    mtimes_before = get_file_mtimes(existing_store)
    assert purge(existing_store, T0, grace=NO_GRACE_PERIOD).left == (
        f"{existing_store.path}/generation-000000",
    )
    assert mtimes_before.items() <= get_file_mtimes(existing_store).items()
    assert not filesystem.remove_own(spark, store.path)
    assert not filesystem.remove_own(
        spark, f"{store.path}/generation-000000/../../inherited"
    )


@pytest.mark.parametrize(
    ("step", "target"), [("write_text", "_PUBLISHED"), ("remove_own", "0000")]
)
def test_interrupted_purge_completes_on_retry(store, monkeypatch, step, target):
    original_step = getattr(filesystem, step)

    def fail_on_target_path(spark, path, *args):
        if path.endswith(target):
            raise OSError("interrupted")
        return original_step(spark, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(filesystem, step, fail_on_target_path)
        purge(store, at(31 * SECONDS_PER_DAY), grace=NO_GRACE_PERIOD)
    assert_points_equal(store.read(at(SECONDS_PER_DAY)), POINTS[2:])
    purge(store, at(31 * SECONDS_PER_DAY), grace=NO_GRACE_PERIOD)
    assert_points_equal(store.rows_on_disk(), POINTS[2:])
