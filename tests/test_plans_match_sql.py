"""Check that each plan with a SQL equivalent matches the DuckDB result for that query."""

import pytest

from quotegauge.plans import (
    audits,
    charts,
    delivery,
    market,
    monitors,
    research,
    spreads,
    upkeep,
)
from tests.comparison import assert_same_rows, run_sql

PLAN_SQL_PAIRS = [
    (delivery.spread_stats_1s, delivery.SYMBOL_POINTS_SQL),
    (delivery.stream_topic_to_store, delivery.TOPIC_POINTS_SQL),
    (delivery.stream_stats_complete, delivery.TOPIC_POINTS_SQL),
    (delivery.feed_to_store_with_restart, delivery.SYMBOL_POINTS_SQL),
    (delivery.rehearse_remote_delivery, delivery.DELIVERED_POINTS_SQL),
    (delivery.stream_subscriptions_to_store, delivery.SUBSCRIPTION_POINTS_SQL),
    (delivery.topic_to_quote_archive, delivery.ARCHIVED_QUOTES_SQL),
    (delivery.topic_replay_from_time, delivery.REPLAYED_POINTS_SQL),
    (upkeep.store_compact_and_expire, upkeep.RETAINED_POINTS_SQL),
    (upkeep.store_retention_purge, upkeep.PURGED_DATES_SQL),
    (upkeep.backfill_spread_store, upkeep.BACKFILLED_POINTS_SQL),
    (upkeep.merge_topic_into_store, upkeep.MERGED_POINTS_SQL),
    (upkeep.store_repair_missing_points, upkeep.MISSING_POINTS_SQL),
    (upkeep.stream_point_upsert, upkeep.CURRENT_POINTS_SQL),
    (upkeep.point_line_export, upkeep.EXPORTED_LINES_SQL),
    (upkeep.point_line_import, upkeep.IMPORTED_POINTS_SQL),
    (upkeep.store_rollup_hourly, upkeep.HOURLY_ROLLUP_SQL),
    (upkeep.quote_dedup, upkeep.DEDUPLICATED_QUOTES_SQL),
    (charts.dashboard_smoothed_metrics, charts.SMOOTHED_METRICS_SQL),
    (charts.metric_select_range, charts.SELECTED_METRICS_SQL),
    (charts.moving_average_15s, charts.MOVING_AVERAGES_SQL),
    (charts.downsample_mean_15s, charts.BUCKET_MEANS_SQL),
    (charts.store_gap_fill, charts.FILLED_SERIES_SQL),
    (charts.chart_extreme_points, charts.EXTREME_POINTS_SQL),
    (charts.spread_spike_points, charts.SPIKE_POINTS_SQL),
    (charts.spread_autocorrelation, charts.AUTOCORRELATION_SQL),
    (audits.topic_validation_report, audits.RECORD_VALIDATION_SQL),
    (audits.topic_offset_audit, audits.OFFSET_RANGES_SQL),
    (audits.topic_partition_load, audits.HOURLY_LOAD_SQL),
    (audits.topic_schema_drift, audits.FIELD_PROFILE_SQL),
    (audits.store_revision_audit, audits.REVISION_COUNTS_SQL),
    (audits.store_reconciliation, audits.RECONCILIATION_SQL),
    (audits.quote_quality_daily, audits.DAILY_QUALITY_SQL),
    (audits.feed_latency_by_minute, audits.MINUTE_LATENCY_SQL),
    (audits.watermark_loss_by_delay, audits.WATERMARK_LOSSES_SQL),
    (audits.late_quote_revisions, audits.LATE_REVISIONS_SQL),
    (audits.feed_outages, audits.OUTAGES_SQL),
    (spreads.quote_spread_series, spreads.SPREAD_SERIES_SQL),
    (spreads.spread_timeframes, spreads.TIMEFRAMES_SQL),
    (spreads.liquidity_ranking_daily, spreads.DAILY_RANKING_SQL),
    (spreads.spread_percentiles_daily, spreads.DAILY_PERCENTILES_SQL),
    (spreads.spread_histogram, spreads.CENT_HISTOGRAM_SQL),
    (spreads.intraday_spread_profile, spreads.INTRADAY_PROFILE_SQL),
    (spreads.widest_spread_seconds, spreads.WIDEST_SECONDS_SQL),
    (spreads.spread_by_venue, spreads.VENUE_CUBE_SQL),
    (spreads.spread_by_condition, spreads.CONDITION_SPREADS_SQL),
    (spreads.spread_shift_day_over_day, spreads.DAILY_SHIFT_SQL),
    (market.time_weighted_spread, market.TIME_WEIGHTED_SQL),
    (market.quote_bars_1m, market.MINUTE_BARS_SQL),
    (market.locked_crossed_episodes, market.LOCKED_PERIODS_SQL),
    (market.spread_recovery_times, market.SHOCK_RECOVERIES_SQL),
    (market.prevailing_quote_snapshots, market.MINUTE_SNAPSHOTS_SQL),
    (market.consolidated_spread, market.BEST_PRICES_SQL),
    (market.venue_best_price_share, market.BEST_PRICE_SHARES_SQL),
    (monitors.stream_dedup_spread_stats, monitors.DISTINCT_STATS_SQL),
    (monitors.stream_sliding_average_15s, monitors.SLIDING_AVERAGES_SQL),
    (monitors.stream_latest_quote, monitors.LATEST_QUOTES_SQL),
    (monitors.stream_quote_bursts, monitors.QUOTE_BURSTS_SQL),
    (monitors.stream_wide_spread_alerts, monitors.SPREAD_ALERTS_SQL),
    (monitors.stream_silent_symbols, monitors.SILENCES_SQL),
    (monitors.stream_compare_feeds, monitors.FEED_COMPARISON_SQL),
    (monitors.stream_spread_vs_history, monitors.SPREAD_RATIOS_SQL),
    (research.spread_correlation_peers, research.CLOSEST_PEERS_SQL),
    (research.spread_activity_depth_fit, research.ACTIVITY_DEPTH_FIT_SQL),
]

parametrize_plans = pytest.mark.parametrize(
    ("plan", "statement"),
    PLAN_SQL_PAIRS,
    ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS],
)


def assert_plan_matches_sql(spark, plan, statement, data_dir):
    actual = plan(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@parametrize_plans
def test_matches_sql_on_recorded_data(spark, recording, plan, statement):
    assert_plan_matches_sql(spark, plan, statement, recording)


@parametrize_plans
def test_matches_sql_on_edge_cases_with_large_input_strategies(
    spark, awkward, as_if_large, plan, statement
):
    assert_plan_matches_sql(spark, plan, statement, awkward)
