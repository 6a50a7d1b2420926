"""Check physical plans for scan, shuffle and join regressions that would be costly on a cluster."""

import re

import pytest

from quotegauge.plans import audits, charts, delivery, market, spreads
from quotegauge.plans.catalog import discover_plans
from quotegauge.sources.store import Store
from quotegauge.sources.tables import TOPIC_RECORDS
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming.spread_job import start_spread_job

REPORT_MODULES = {module.__name__ for module in (audits, charts, market, spreads)}
REPORTS = [
    plan for plan in discover_plans().values() if plan.__module__ in REPORT_MODULES
]


@pytest.fixture
def shape(spark, awkward, as_if_large, configure, capsys):
    """Return a function that captures the physical plan used for large inputs, with AQE off."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(plan) -> str:
        plan(spark, awkward).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(physical_plan: str) -> int:
    return len(re.findall(r"- Exchange hashpartitioning", physical_plan))


@pytest.mark.parametrize("plan", REPORTS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(shape, plan):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", shape(plan))


def test_spread_stats_pushes_down_symbol_filter_and_shuffles_once(shape):
    physical_plan = shape(delivery.spread_stats_1s)
    assert "EqualTo(symbol,ZQVX)" in physical_plan
    assert count_shuffles(physical_plan) == 1


def test_stream_pushes_down_topic_filter_and_prunes_columns(
    spark, awkward, tmp_path, capsys
):
    topic = FolderTopic(TOPIC_RECORDS.path(awkward))
    store = Store(spark, str(tmp_path / "store"))
    query = start_spread_job(spark, topic, store, str(tmp_path / "progress"))
    query.awaitTermination()
    query.explain()
    physical_plan = capsys.readouterr().out
    assert "EqualTo(topic,raw-data)" in physical_plan
    assert "ReadSchema: struct<topic:string,msg_value:binary>" in physical_plan
    assert all(
        len(list(date_dir.glob("*.parquet"))) == 1
        for date_dir in tmp_path.glob("store/*/date=*")
    )


def test_payload_is_parsed_once_with_pruned_schema(shape):
    from_json_pattern = (
        r"from_json\(StructField\(seal_\w+,ArrayType\(StructType\((.*?)\),true\),true\)"
    )
    [fields] = re.findall(from_json_pattern, shape(delivery.spread_stats_1s))
    *field_names, _sentinel = re.findall(r"StructField\((\w+)", fields)
    assert field_names == ["bid_price", "ask_price", "timestamp"]


def test_chart_pushes_down_filters_and_prunes_unused_metrics(shape):
    physical_plan = shape(charts.metric_select_range)
    assert "EqualTo(measurement,testmeasurement)" in physical_plan
    assert "GreaterThanOrEqual(point_time" in physical_plan
    assert "min_spread" not in physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        charts.moving_average_15s,
        charts.dashboard_smoothed_metrics,
        charts.spread_spike_points,
    ],
)
def test_smoothing_adds_one_shuffle_after_deduplication(shape, plan):
    assert count_shuffles(shape(plan)) == 2


def test_recovery_times_read_only_materialized_spread_changes(shape):
    physical_plan = shape(market.spread_recovery_times)
    assert "FileScan" not in physical_plan
    assert "BroadcastExchange" not in physical_plan


@pytest.mark.parametrize("plan", [market.quote_bars_1m, market.time_weighted_spread])
def test_adjacent_quote_reports_scan_and_sort_once(shape, plan):
    physical_plan = shape(plan)
    assert (
        physical_plan.count("FileScan"),
        physical_plan.count(" Sort ["),
        count_shuffles(physical_plan),
    ) == (1, 1, 2)


def test_ewma_scans_points_once(shape):
    assert shape(charts.spread_ewma).count("FileScan") == 1


@pytest.mark.parametrize(
    "plan",
    [
        audits.watermark_loss_by_delay,
        market.locked_crossed_episodes,
        market.quote_bars_1m,
        market.spread_recovery_times,
        market.time_weighted_spread,
    ],
)
def test_quote_windows_are_partitioned_by_slice(shape, plan):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", shape(plan)
    )
    quote_windows = [window for window in windows if "quote_id" in window]
    assert quote_windows and all("_slice" in window for window in quote_windows)
