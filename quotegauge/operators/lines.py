"""Parse line protocol text into points, recording a rejection reason for each invalid line."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, get, greatest, lit, size, when

from quotegauge.functions import line_protocol
from quotegauge.functions.clock import nanos_to_timestamp
from quotegauge.operators.computed import with_computed_columns
from quotegauge.operators.versions import get_latest_versions
from quotegauge.schemas import METRICS, POINT_KEY, SPREAD_METRICS


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a point or a rejection ``reason``, skipping blank lines and comments.

    Unknown fields are ignored and missing fields are null. The rejection reasons are ``bad_shape``,
    ``bad_time``, ``repeated_field``, ``bad_value`` and ``no_known_field``.
    """
    text = btrim("line_text", lit(" \r"))
    measurement, fields, timestamp = (get("parts", index) for index in range(3))
    raw_values = {metric: col(f"{metric}_texts") for metric in METRICS}
    tokenized = (
        lines.filter((text != "") & ~text.startswith("#"))
        .withColumn("parts", line_protocol.split_line(text))
        .withColumns(
            {
                f"{key}_texts": line_protocol.extract_field_values(fields, key)
                for key in METRICS
            }
        )
    )
    first_values = {metric: get(values, 0) for metric, values in raw_values.items()}
    point_cols = {
        "measurement": line_protocol.unescape_measurement(measurement),
        "time_ns": line_protocol.parse_integer(timestamp),
        **{
            metric: line_protocol.parse_decimal(first_values[metric])
            for metric in SPREAD_METRICS
        },
        "sample_size": line_protocol.parse_count(first_values["sample_size"]),
    }
    max_occurrences = greatest(*map(size, raw_values.values()))
    parse_failures = [
        first_values[metric].isNotNull() & col(metric).isNull() for metric in METRICS
    ]
    reason = (
        when((size("parts") != 3) | ~line_protocol.is_field_list(fields), "bad_shape")
        .when(col("time_ns").isNull(), "bad_time")
        .when(max_occurrences > 1, "repeated_field")
        .when(reduce(operator.or_, parse_failures), "bad_value")
        .when(max_occurrences == 0, "no_known_field")
    )
    return (
        with_computed_columns(tokenized, point_cols)
        .withColumns({"point_time": nanos_to_timestamp("time_ns"), "reason": reason})
        .select("line_id", "line_text", *POINT_KEY, *METRICS, "reason")
    )


def get_latest_valid_points(parsed: DataFrame) -> DataFrame:
    """Deduplicate :func:`parse_lines` output to the last valid line per measurement and time."""
    valid_points = parsed.filter(col("reason").isNull()).select(
        *POINT_KEY, *METRICS, "line_id"
    )
    return get_latest_versions(valid_points, version="line_id")
