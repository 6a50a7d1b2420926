"""Audit topic records for invalid payloads, offset gaps, partition skew and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    size,
    substr,
    when,
)

from quotegauge.functions import json_text
from quotegauge.functions.clock import HOUR, truncate_timestamp, utc_date
from quotegauge.functions.prices import spread
from quotegauge.operators.computed import with_computed_columns
from quotegauge.operators.ordering import Ordering, greatest_before, total_before
from quotegauge.operators.payloads import parse_records
from quotegauge.schemas import PRICE_COLUMNS, WIRE_QUOTE_SCHEMA
from quotegauge.session import truncate_lineage


def _payload_bytes() -> Column:
    return coalesce(octet_length("msg_value"), lit(0))


def build_validation_report(records: DataFrame) -> DataFrame:
    """Count records and bytes per topic, day and validation status.

    The spread job drops ``empty``, ``malformed`` and ``no_time`` records, counts ``no_spread``
    records without averaging them, and includes ``ok`` records in every metric.
    """
    status = coalesce("reason", when(spread().isNull(), "no_spread").otherwise("ok"))
    return (
        parse_records(records, PRICE_COLUMNS)
        .groupBy(
            "topic", utc_date("msg_time").alias("msg_date"), status.alias("verdict")
        )
        .agg(
            count("*").alias("n_records"),
            F.sum(_payload_bytes()).alias("n_bytes"),
        )
    )


def find_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Find each partition's contiguous offset ranges and the size of the gap before each range."""
    partition_cols = ["topic", "topic_partition"]
    offset = col("msg_offset")
    annotated = Ordering.of(records, partition_cols, ["msg_offset"]).annotate(
        records, n_before=total_before(lit(1)), last_offset=greatest_before(offset)
    )
    # Gaps and islands: offset minus row number is constant within a contiguous range.
    offset_ranges = annotated.groupBy(
        *partition_cols, (offset - col("n_before")).alias("run")
    ).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count("*").alias("n_records"),
        min_by(offset - col("last_offset") - 1, offset).alias("missing_before"),
        F.min("msg_time").alias("min_time"),
        F.max("msg_time").alias("max_time"),
    )
    return offset_ranges.drop("run")


def compute_hourly_load(records: DataFrame) -> DataFrame:
    """Compute record count, bytes, peak rate and share of topic traffic per partition and hour."""
    topic_hour_cols = ("topic", "hour_start")
    second = truncate_timestamp("msg_time", 1).alias("second")
    per_second_load = records.groupBy("topic", "topic_partition", second).agg(
        count("*").alias("n_records"), F.sum(_payload_bytes()).alias("n_bytes")
    )
    hourly_load = (
        per_second_load.withColumn("hour_start", truncate_timestamp("second", HOUR))
        .groupBy(*topic_hour_cols, "topic_partition")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("n_records").alias("peak_per_second"),
        )
    )
    topic_total = F.sum("n_records").over(Window.partitionBy(*topic_hour_cols))
    return hourly_load.withColumn("share", col("n_records") / topic_total)


def _deduplicate_members(members: Column) -> Column:
    """Deduplicate JSON object members by key, keeping each key's first entry in ``members``."""
    keys = members["key"]
    deduplicated = F.filter(
        members, lambda member, index: array_position(keys, member["key"]) == index + 1
    )
    return when(size(array_distinct(keys)) == size(keys), members).otherwise(
        deduplicated
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count JSON objects per day, top-level key and value type."""
    parsed = json_text.parse_members(json_text.decode_utf8(col("msg_value")))
    computed_cols = {"members": json_text.get_members(col("parsed"))}
    parsed_records = with_computed_columns(
        records.withColumn("parsed", parsed), computed_cols
    )
    members = parsed_records.filter(col("members").isNotNull()).select(
        utc_date("msg_time").alias("msg_date"),
        posexplode_outer(_deduplicate_members(col("members"))).alias(
            "position", "member"
        ),
    )
    field_name = substr("member.key", lit(len(json_text.STRING_PREFIX) + 1)).alias(
        "field_name"
    )
    json_type = json_text.token_type(col("member.value")).alias("json_type")
    # Count each object once: at its first member, or at the null row emitted for an empty object.
    is_first = coalesce("position", lit(0)) == 0
    field_counts = truncate_lineage(
        members.groupBy("msg_date", field_name, json_type).agg(
            count("*").alias("n_records"), count_if(is_first).alias("n_first")
        )
    )
    daily_totals = field_counts.groupBy("msg_date").agg(
        F.sum("n_first").alias("n_objects")
    )
    return (
        field_counts.filter(col("field_name").isNotNull())
        .join(daily_totals, "msg_date")
        .withColumn("share", col("n_records") / col("n_objects"))
        .withColumn("in_schema", col("field_name").isin(WIRE_QUOTE_SCHEMA.names))
        .drop("n_first", "n_objects")
    )
