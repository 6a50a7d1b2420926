"""Plans for store backfill, repair, import, export and maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quotegauge import defaults
from quotegauge.functions.clock import utc_date
from quotegauge.jobs import retention, transfer, upkeep
from quotegauge.operators.versions import filter_time_range
from quotegauge.plans import shared_sql as sql
from quotegauge.plans.parameters import (
    AS_OF,
    NUM_REPLAY_BATCHES,
    FIRST_MAINTENANCE_TIME,
    SYMBOL,
)
from quotegauge.session import truncate_lineage, create_temp_path
from quotegauge.sources.playback import split_into_batches, replay_batches
from quotegauge.sources.store import Store
from quotegauge.sources.tables import (
    FEED_QUOTES,
    POINT_LINES,
    POINT_WRITES,
    SUBSCRIPTIONS,
    TOPIC_RECORDS,
    read_latest_points,
)
from quotegauge.sources.topics import FolderTopic
from quotegauge.streaming.spread_job import start_write_path


def _copy_recorded_store(spark: SparkSession, folder: str) -> Store:
    """Copy the recorded store to a temporary path so the source data is never modified."""
    store = Store(spark, create_temp_path(spark, "store"))
    store.append(POINT_WRITES.read(spark, folder))
    return store


RETAINED_POINTS_SQL = f"""
SELECT *, point_time::DATE AS point_date
FROM {sql.POINTS} WHERE point_time >= {sql.timestamp_literal(AS_OF)} - INTERVAL 30 DAYS
"""


def store_compact_and_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store to the latest version of each point and drop points over 30 days old."""
    store = _copy_recorded_store(spark, folder)
    upkeep.compact_and_expire(store, AS_OF)
    return store.versions().withColumn("point_date", utc_date("point_time"))


PURGED_DATES_SQL = f"""
WITH runs (run_number, held_from, written_from, written_until, horizon) AS (VALUES
    (1, '-infinity'::TIMESTAMP, '-infinity'::TIMESTAMP, {sql.timestamp_literal(FIRST_MAINTENANCE_TIME)},
        {sql.timestamp_literal(FIRST_MAINTENANCE_TIME - defaults.RETENTION)}),
    (2, {sql.timestamp_literal(FIRST_MAINTENANCE_TIME - defaults.RETENTION)}, {sql.timestamp_literal(FIRST_MAINTENANCE_TIME)},
        'infinity'::TIMESTAMP, {sql.timestamp_literal(AS_OF - defaults.RETENTION)}))
SELECT run_number, point_time::DATE AS point_date,
       CASE WHEN bool_and(point_time < horizon) THEN 'dropped'
            WHEN bool_or(point_time < horizon OR point_time >= written_from) THEN 'compacted'
            ELSE 'untouched' END AS action,
       count(*) AS n_points, count(*) FILTER (point_time < horizon) AS n_expired,
       n_points - n_expired AS rows_left,
       coalesce(sum(sample_size) FILTER (point_time >= horizon), 0)::BIGINT AS quotes_left
FROM {sql.POINTS} JOIN runs ON point_time >= held_from AND point_time < written_until
GROUP BY 1, 2
"""


def store_retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge a growing store twice and return each run's action and remaining counts per date."""
    store = Store(spark, create_temp_path(spark, "purge"))
    writes = POINT_WRITES.read(spark, folder)
    store.append(filter_time_range(writes, None, FIRST_MAINTENANCE_TIME))
    first_audit = retention.purge_with_audit(store, FIRST_MAINTENANCE_TIME).select(
        lit(1).alias("run_number"), "*"
    )
    store.append(filter_time_range(writes, FIRST_MAINTENANCE_TIME, None))
    return first_audit.union(
        retention.purge_with_audit(store, AS_OF).select(lit(2), "*")
    )


BACKFILLED_POINTS_SQL = f"""
SELECT symbol, window_start AS point_time, {sql.METRIC_AGGS}, quote_date AS point_date
FROM {sql.IDENTIFIED_QUOTES} GROUP BY symbol, window_start, quote_date
"""


def backfill_spread_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every symbol's per-second points from the recorded quotes in one run."""
    store = Store(spark, create_temp_path(spark, "backfill"), upkeep.SYMBOL_POINTS)
    upkeep.backfill(spark, FEED_QUOTES.path(folder), store)
    return (
        store.versions()
        .drop("batch_id")
        .withColumn("point_date", utc_date("point_time"))
    )


MERGED_POINTS_SQL = f"""
WITH stored AS (SELECT * EXCLUDE (batch_id) FROM {sql.POINTS}),
fresh AS (
    SELECT '{defaults.MEASUREMENT}' AS measurement, window_start AS point_time, {sql.METRIC_AGGS}
    FROM {sql.DECODED_QUOTES} WHERE symbol = '{SYMBOL}' GROUP BY window_start)
SELECT *, 'replaced' AS outcome FROM fresh SEMI JOIN stored USING (measurement, point_time)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (measurement, point_time)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (measurement, point_time)
"""


def merge_topic_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the symbol's points from the topic into the store and return each point's outcome."""
    store = _copy_recorded_store(spark, folder)
    records = FolderTopic(TOPIC_RECORDS.path(folder)).read(spark)
    return upkeep.get_merge_outcomes(
        store, upkeep.merge_records(store, records, SYMBOL)
    )


MISSING_POINTS_SQL = f"""
WITH expected AS (
    SELECT measurement, window_start AS point_time, {sql.METRIC_AGGS}
    FROM {sql.ROUTED_QUOTES} GROUP BY measurement, window_start)
SELECT * FROM expected ANTI JOIN {sql.POINTS} USING (measurement, point_time)
"""


def store_repair_missing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return the missing points for subscribed seconds that have quotes."""
    quotes = FEED_QUOTES.read(spark, folder)
    subscriptions = SUBSCRIPTIONS.read(spark, folder)
    return upkeep.repair(_copy_recorded_store(spark, folder), quotes, subscriptions)


CURRENT_POINTS_SQL = f"SELECT * FROM {sql.POINTS}"


def stream_point_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged writes as an unordered stream and return each point's latest version."""
    work_dir = create_temp_path(spark, "upserts")
    store = Store(spark, f"{work_dir}/store")
    replay_batches(
        split_into_batches(
            POINT_WRITES.read(spark, folder), F.hash("batch_id"), NUM_REPLAY_BATCHES
        ),
        f"{work_dir}/inbox",
        lambda writes: start_write_path(writes, store, f"{work_dir}/progress"),
    )
    return store.read()


def _field_sql(name: str) -> str:
    return (
        f"'{name}=' || round(({sql.finite_or_null(name)})::VARCHAR::DECIMAL(38, 24), 6)"
    )


EXPORTED_LINES_SQL = rf"""
SELECT measurement, epoch_ns(point_time) AS time_ns,
       concat_ws(' ', replace(replace(replace(replace(measurement, ',', '\,'), ' ', '\ '),
                                      chr(10), '\n'), chr(13), '\r'),
                 concat_ws(',', {_field_sql("min_spread")}, {_field_sql("max_spread")},
                           {_field_sql("avg_spread")}, 'sample_size=' || sample_size || 'i'),
                 epoch_ns(point_time)) AS line_text
FROM {sql.POINTS}
"""


def point_line_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every point as line protocol for bulk loading and return the lines."""
    points = truncate_lineage(read_latest_points(spark, folder))
    transfer.export_lines(points, create_temp_path(spark, "export"))
    return transfer.to_line_protocol(points)


IMPORTED_POINTS_SQL = rf"""
WITH lines AS (SELECT line_id, trim(line_text, ' ' || chr(13)) AS text FROM point_lines),
parts AS (
    SELECT line_id, unnest(regexp_extract(text,
        '^((?:\\ |[^ ])*(?:\\ |[^ \\])) ((?:\\ |[^ ])*(?:\\ |[^ \\])) ([+-]?\d+)$',
        ['name', 'fields', 'nanos']))
    FROM lines WHERE NOT starts_with(text, '#')),
pairs AS (
    SELECT line_id, name, try_cast(nanos AS BIGINT) AS ts_ns,
           unnest(string_split(fields, ',')) AS pair
    FROM parts),
fields AS (
    SELECT *, regexp_extract(pair, '^([^=]+)=', 1) AS field,
           field IN ('min_spread', 'max_spread', 'avg_spread', 'sample_size') AS is_known,
           try_cast(regexp_extract(pair, '^[^=]+=([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$', 1)
                    AS DOUBLE) AS number,
           try_cast(regexp_extract(pair, '^[^=]+=([+-]?\d+)i$', 1) AS BIGINT) AS whole
    FROM pairs WHERE ts_ns IS NOT NULL),
accepted AS (
    SELECT regexp_replace(name, '\\([, ])', '\1', 'g') AS measurement,
           {sql.EVENT_TIME} AS point_time,
           max(number) FILTER (field = 'min_spread') AS min_spread,
           max(number) FILTER (field = 'max_spread') AS max_spread,
           max(number) FILTER (field = 'avg_spread') AS avg_spread,
           max(whole) FILTER (field = 'sample_size') AS sample_size, line_id
    FROM fields GROUP BY line_id, name, ts_ns
    HAVING bool_and(field <> '') AND bool_or(is_known)
       AND count(*) FILTER (is_known) = count(DISTINCT field) FILTER (
           is_known AND if(field = 'sample_size', whole IS NOT NULL, isfinite(number))))
SELECT * FROM accepted
QUALIFY row_number() OVER (PARTITION BY measurement, point_time ORDER BY line_id DESC) = 1
"""


def point_line_import(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a store from the line protocol dump and return each point with its source line ID."""
    work_dir = create_temp_path(spark, "import")
    store = Store(spark, f"{work_dir}/store")
    transfer.import_lines(
        POINT_LINES.read(spark, folder), store, f"{work_dir}/quarantine"
    )
    return store.versions().withColumnRenamed("batch_id", "line_id")


HOURLY_ROLLUP_SQL = f"""
SELECT measurement, {sql.bucket("point_time", 3600)} AS hour_start, count(*) AS n_points,
       min({sql.finite_or_null("min_spread")}) AS min_spread, max({sql.finite_or_null("max_spread")}) AS max_spread,
       avg({sql.finite_or_null("avg_spread")}) AS avg_spread, sum(sample_size)::BIGINT AS sample_size
FROM {sql.POINTS} GROUP BY 1, 2
"""


def store_rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly rollup from the earlier writes, then refresh it with the later ones."""
    work_dir = create_temp_path(spark, "rollup")
    store = Store(spark, f"{work_dir}/store")
    rollup = Store(spark, f"{work_dir}/hourly", upkeep.HOURLY_ROLLUP)
    for writes in split_into_batches(POINT_WRITES.read(spark, folder), "batch_id", 2):
        store.append(writes)
        upkeep.refresh_rollup(store, rollup, writes)
    return rollup.read().drop("batch_id")


DEDUPLICATED_QUOTES_SQL = f"""
SELECT quote_id, symbol, ts_ns, received_at, count(*) OVER copies AS n_copies,
       max(received_at) OVER copies AS last_received_at
FROM {sql.QUOTES}
WINDOW copies AS (PARTITION BY {sql.QUOTE_FIELDS})
QUALIFY row_number() OVER (copies ORDER BY received_at, quote_id) = 1
"""


def quote_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and write the recorded quotes, and return each quote's delivery count."""
    quotes = FEED_QUOTES.read(spark, folder)
    deduplicated = transfer.write_deduplicated_quotes(
        quotes, create_temp_path(spark, "first-deliveries")
    )
    return deduplicated.select(
        "quote_id", "symbol", "ts_ns", "received_at", "n_copies", "last_received_at"
    )
