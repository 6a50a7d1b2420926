"""Tests for line protocol export and import. Malformed lines are synthetic."""

from pathlib import Path

from pyspark.sql.functions import lit

from quotegauge.jobs.transfer import export_lines, import_lines, to_line_protocol
from quotegauge.operators.lines import get_latest_valid_points, parse_lines
from quotegauge.schemas import POINT_LINE_SCHEMA, POINT_WRITE_SCHEMA
from quotegauge.sources.generations import Generations
from quotegauge.sources.store import Store
from tests.builders import EPOCH, INF, NAN, make_df, point
from tests.comparison import assert_same_rows, collect_rows


def read_sorted_lines(folder: str) -> list[str]:
    files = Path(folder).glob("part-*")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def test_spreads_are_written_with_six_decimals(spark):
    text_by_value = {
        0.25: "0.250000",
        1e-4: "0.000100",
        5e-7: "0.000001",
        -1.0000005: "-1.000001",
        -4e-7: "0.000000",
        -0.0: "0.000000",
        1e40: "1" + "0" * 40 + ".000000",
    }
    points = [point(0, None, avg_spread=value) for value in text_by_value]
    lines = to_line_protocol(make_df(spark, points, POINT_WRITE_SCHEMA)).select(
        "line_text"
    )
    template = "desk avg_spread={},sample_size=1i 1704067200000000000"
    assert_same_rows(
        lines, [(template.format(text),) for text in text_by_value.values()]
    )


def test_second_export_replaces_the_first(spark, tmp_path):
    first = [point(0, 0.25, 2, max_spread=0.75, avg_spread=0.5)]
    second = [point(2, None, max_spread=NAN, avg_spread=INF, measurement="é 2,x")]
    assert read_sorted_lines(
        export_lines(make_df(spark, first, POINT_WRITE_SCHEMA), str(tmp_path))
    ) == [
        "desk min_spread=0.250000,max_spread=0.750000,avg_spread=0.500000,sample_size=2i"
        " 1704067200000000000"
    ]
    export_lines(make_df(spark, second, POINT_WRITE_SCHEMA), str(tmp_path))
    current = Generations(spark, str(tmp_path)).current()
    assert read_sorted_lines(current) == [
        "é\\ 2\\,x sample_size=1i 1704067202000000000"
    ]


def test_line_breaks_in_measurement_name_are_escaped(spark, tmp_path):
    points = make_df(
        spark, [point(0, None, measurement="#a\r\nb\\")], POINT_WRITE_SCHEMA
    )
    assert read_sorted_lines(export_lines(points, str(tmp_path))) == [
        "#a\\r\\nb\\ sample_size=1i 1704067200000000000"
    ]


def test_points_round_trip_exactly_at_full_precision(spark):
    spreads = [100.02 - 100.0, 1e-300, -1.5e300, 0.0, None]
    names = ["desk", "a b,c", "a\\ b", "価格=1", "x#"]
    rows = [
        point(-2e9, spread, -7, measurement=name)
        for spread, name in zip(spreads, names)
    ]
    points = make_df(spark, rows, POINT_WRITE_SCHEMA).drop("batch_id")
    lines = to_line_protocol(points, decimals=None).select(
        lit(0).alias("line_id"), "line_text"
    )
    restored = get_latest_valid_points(parse_lines(lines)).drop("line_id")
    assert sorted(collect_rows(restored)) == sorted(collect_rows(points))


def test_import_keeps_latest_valid_line_and_quarantines_invalid_lines(spark, tmp_path):
    reason_by_line = {
        "desk min_spread=1,sample_size=4i 0": None,
        " desk max_spread=2.5E-2,lag=1i 999\r": None,
        "# comment": None,
        "": None,
        "desk sample_size=5i": "bad_shape",
        "desk  sample_size=5i 0": "bad_shape",
        "desk sample_size 0": "bad_shape",
        "desk sample_size=5i 1e3": "bad_time",
        "desk sample_size=5i,sample_size=5i 0": "repeated_field",
        "desk sample_size=5 0": "bad_value",
        "desk avg_spread=1e999 0": "bad_value",
        "desk avg_spread=1d 0": "bad_value",
        "desk lag=1i 0": "no_known_field",
    }
    rows = [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate(reason_by_line)
    ]
    store = Store(spark, str(tmp_path / "store"))
    rejects_path = import_lines(
        make_df(spark, rows, POINT_LINE_SCHEMA), store, str(tmp_path / "rejects")
    )
    assert collect_rows(store.read()) == [("desk", EPOCH, None, 0.025, None, None, 1)]
    expected = [
        (line_id, *case)
        for line_id, case in enumerate(reason_by_line.items())
        if case[1]
    ]
    assert_same_rows(spark.read.parquet(rejects_path), expected)
