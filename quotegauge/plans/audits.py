"""Data quality and health checks for the feed, the topic and the store."""

from pyspark.sql import DataFrame, SparkSession

from quotegauge import defaults
from quotegauge.operators import feed_audits, spread_stats, store_audits, topic_audits
from quotegauge.operators.versions import get_latest_versions
from quotegauge.plans import shared_sql as sql
from quotegauge.schemas import WIRE_QUOTE_SCHEMA
from quotegauge.sources.tables import (
    FEED_QUOTES,
    PAIRED_QUOTES,
    PAIRED_WRITES,
    POINT_WRITES,
    SUBSCRIPTIONS,
    TOPIC_RECORDS,
)
from quotegauge.sources.topics import FolderTopic

RECORD_VALIDATION_SQL = f"""
SELECT topic, msg_time::DATE AS msg_date,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN ts_ns IS NULL THEN 'no_time'
            WHEN bid_price IS NULL OR ask_price IS NULL THEN 'no_spread'
            ELSE 'ok' END AS verdict,
       count(*) AS n_records, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes
FROM {sql.PARSED_RECORDS} GROUP BY 1, 2, 3
"""


def topic_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per topic and day that the spread job would drop or leave without a spread."""
    return topic_audits.build_validation_report(TOPIC_RECORDS.read(spark, folder))


OFFSET_RANGES_SQL = f"""
WITH numbered AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY topic, topic_partition
                                              ORDER BY msg_offset) AS run
    FROM {sql.RECORDS})
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS n_records,
       run - lag(run) OVER (PARTITION BY topic, topic_partition ORDER BY run) AS missing_before,
       min(msg_time) AS min_time, max(msg_time) AS max_time
FROM numbered GROUP BY topic, topic_partition, run
"""


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each partition's contiguous offset ranges and the gaps between them."""
    return topic_audits.find_contiguous_offset_ranges(TOPIC_RECORDS.read(spark, folder))


HOURLY_LOAD_SQL = f"""
WITH records AS (
    SELECT *, {sql.bucket("msg_time", 3600)} AS hour_start,
           count(*) OVER (PARTITION BY topic, topic_partition, {sql.bucket("msg_time", 1)}) AS rate
    FROM topic_records)
SELECT topic, hour_start, topic_partition, count(*) AS n_records,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS n_bytes, max(rate) AS peak_per_second,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS share
FROM records GROUP BY 1, 2, 3
"""


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly traffic and peak rate per partition, for sizing batches and detecting skew."""
    return topic_audits.compute_hourly_load(TOPIC_RECORDS.read(spark, folder))


FIELD_PROFILE_SQL = f"""
WITH objects AS (
    SELECT doc, msg_time::DATE AS msg_date, count(*) OVER (PARTITION BY msg_time::DATE) AS n_objects
    FROM {sql.RECORDS} WHERE topic = '{defaults.TOPIC}' AND doc IS NOT NULL),
fields AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects),
typed AS (
    SELECT *, json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM fields)
SELECT msg_date, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS n_records, count(*) / max(n_objects) AS share,
       field_name IN {tuple(WIRE_QUOTE_SCHEMA.names)} AS in_schema
FROM typed GROUP BY 1, 2, 3
"""


def topic_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile payload keys and value types per day, flagging whether each key is in the schema."""
    return topic_audits.profile_fields(
        FolderTopic(TOPIC_RECORDS.path(folder)).read(spark)
    )


REVISION_COUNTS_SQL = f"""
WITH versions AS (
    SELECT measurement, point_time, batch_id, sample_size, count(*) AS n_writes,
           (min_spread, max_spread, avg_spread, sample_size) AS fields
    FROM point_writes GROUP BY ALL),
compared AS (
    SELECT *, row_number() OVER point AS nth, lag(sample_size) OVER point AS older_size,
           fields IS NOT DISTINCT FROM lag(fields) OVER point AS is_same
    FROM versions WINDOW point AS (PARTITION BY measurement, point_time ORDER BY batch_id))
SELECT measurement, {sql.to_utc("point_time")}::DATE AS point_date, sum(n_writes)::BIGINT AS n_writes,
       count(DISTINCT point_time) AS n_points, sum(n_writes - 1)::BIGINT AS n_replays,
       count(*) FILTER (nth > 1 AND is_same) AS n_unchanged,
       count(*) FILTER (nth > 1 AND NOT is_same) AS n_revised,
       count(*) FILTER (sample_size < older_size) AS n_shrunk, max(nth) AS max_versions
FROM compared GROUP BY 1, 2
"""


def store_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count replays, no-op rewrites, revisions and sample size decreases in the store's write log."""
    return store_audits.audit_revisions(POINT_WRITES.read(spark, folder))


def _metric_matches_sql(metric: str) -> str:
    return f"""(e.{metric} IS NOT DISTINCT FROM s.{metric}
                OR coalesce(abs(e.{metric} - s.{metric}) <= 1e-9, false))"""


RECONCILIATION_SQL = f"""
WITH feed_quotes AS (FROM paired_quotes), point_writes AS (FROM paired_writes),
expected AS (
    SELECT measurement, window_start AS point_time, {sql.METRIC_AGGS}
    FROM {sql.ROUTED_QUOTES} GROUP BY 1, 2),
compared AS (
    SELECT measurement, point_time, e.sample_size AS want, s.sample_size AS have,
           {_metric_matches_sql("min_spread")} AND {_metric_matches_sql("max_spread")} AND {_metric_matches_sql("avg_spread")}
               AS is_same
    FROM expected e FULL JOIN {sql.POINTS} s USING (measurement, point_time))
SELECT measurement, point_time::DATE AS point_date, count(want) AS n_expected,
       count(*) FILTER (have = want AND is_same) AS n_agreeing,
       count(*) FILTER (have = want AND NOT is_same) AS n_differing,
       count(*) FILTER (have < want) AS n_undercounted,
       count(*) FILTER (have > want) AS n_overcounted,
       count(*) - count(have) AS n_missing, count(*) - count(want) AS n_unexpected
FROM compared GROUP BY 1, 2 HAVING count(want) > 0
"""


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each subscription's stored points against the recorded quotes, per day."""
    quotes = PAIRED_QUOTES.read(spark, folder)
    subscriptions = SUBSCRIPTIONS.read(spark, folder)
    expected = spread_stats.compute_subscription_points(quotes, subscriptions)
    return store_audits.reconcile_points(
        expected, get_latest_versions(PAIRED_WRITES.read(spark, folder))
    )


DAILY_QUALITY_SQL = f"""
WITH classed AS (
    SELECT *, CASE WHEN bid_price IS NULL OR ask_price IS NULL THEN 1
                   WHEN NOT (isfinite(bid_price) AND isfinite(ask_price)) THEN 2
                   WHEN least(bid_price, ask_price) <= 0 THEN 3
                   WHEN ask_price < bid_price THEN 4
                   WHEN ask_price = bid_price THEN 5 ELSE 6 END AS class
    FROM {sql.QUOTES})
SELECT symbol, received_at::DATE AS received_date, count(*) AS n_quotes,
       count(*) FILTER (class = 1) AS n_missing, count(*) FILTER (class = 2) AS n_not_finite,
       count(*) FILTER (class = 3) AS n_non_positive, count(*) FILTER (class = 4) AS n_crossed,
       count(*) FILTER (class = 5) AS n_locked, count(*) FILTER (class = 6) AS n_normal,
       count(*) - count(ts_ns) AS n_no_time,
       count(*) - count(*) FILTER (bid_size > 0 AND ask_size > 0) AS n_bad_size
FROM classed GROUP BY 1, 2
"""


def quote_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count quotes per symbol and day whose prices, sizes or timestamps distort spread metrics."""
    return feed_audits.compute_daily_quality(FEED_QUOTES.read(spark, folder))


MINUTE_LATENCY_SQL = f"""
WITH minutes AS (
    SELECT tape, {sql.bucket("received_at", 60)} AS minute_start, count(*) AS n_quotes,
           list_sort(list(epoch_us(received_at) - epoch_us(event_time))) AS sorted
    FROM {sql.QUOTES} WHERE ts_ns IS NOT NULL GROUP BY 1, 2)
SELECT tape, minute_start, n_quotes, len([x FOR x IN sorted IF x < 0]) AS n_early,
       len([x FOR x IN sorted IF x > 1000000]) AS n_late, sorted[1] AS min_us,
       sorted[(n_quotes * 50 + 99) // 100] AS p50_us, sorted[(n_quotes * 99 + 99) // 100] AS p99_us,
       sorted[-1] AS max_us
FROM minutes
"""


def feed_latency_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Report quote-to-arrival latency per tape and minute, to reveal stalls and clock skew."""
    return feed_audits.compute_latency_by_minute(FEED_QUOTES.read(spark, folder))


WATERMARK_LOSSES_SQL = f"""
WITH arrivals AS (
    SELECT symbol, window_start,
           max(event_time) OVER (ORDER BY received_at, quote_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM {sql.IDENTIFIED_QUOTES}),
delays AS (SELECT unnest([0, 1, 5, 15, 60, 300]) AS delay_seconds)
SELECT delay_seconds, (SELECT count(*) FROM arrivals) AS n_quotes, count(symbol) AS n_lost,
       count(DISTINCT (symbol, window_start)) FILTER (symbol IS NOT NULL) AS n_windows_hit,
       count(symbol) / (SELECT nullif(count(*), 0) FROM arrivals) AS lost_share
FROM delays LEFT JOIN arrivals
  ON epoch_us(newest) - epoch_us(window_start) >= (1 + delay_seconds) * 1000000
GROUP BY delay_seconds
"""


def watermark_loss_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Count the quotes each watermark delay would drop, to help choose a bound on job state."""
    return feed_audits.simulate_watermark_losses(FEED_QUOTES.read(spark, folder))


LATE_REVISIONS_SQL = f"""
SELECT symbol, window_start, count(*) FILTER (timely) AS timely_size, count(*) AS final_size,
       avg(spread) FILTER (timely) AS timely_avg_spread, avg(spread) AS final_avg_spread,
       max(received_at) AS settled_at
FROM (SELECT *, received_at <= window_start + INTERVAL 2 SECONDS AS timely FROM {sql.IDENTIFIED_QUOTES})
GROUP BY 1, 2 HAVING NOT bool_and(timely)
"""


def late_quote_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare on-time and final metrics for one-second windows revised by late quotes."""
    return feed_audits.find_late_revisions(FEED_QUOTES.read(spark, folder))


OUTAGES_SQL = f"""
SELECT lag(ts_ns) OVER (PARTITION BY quote_date ORDER BY ts_ns) AS start_ns, ts_ns AS end_ns,
       end_ns - start_ns AS gap_ns, quote_date
FROM {sql.QUOTES} WHERE ts_ns IS NOT NULL QUALIFY gap_ns >= 10000000000
"""


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect intraday gaps of at least ten seconds with no quotes for any symbol."""
    return feed_audits.detect_outages(FEED_QUOTES.read(spark, folder))
