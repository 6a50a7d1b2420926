"""Tests for the ML models, using held-out days and synthetic data with known ground truth."""

from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quotegauge.models import anomalies, clusters, forecast, regimes, widening
from quotegauge.plans import research, shared_sql
from quotegauge.plans.parameters import TEST_START
from quotegauge.schemas import POINT_WRITE_SCHEMA
from quotegauge.sources.tables import FEED_QUOTES, read_latest_points
from tests.builders import NAN, T0, at, make_df, to_epoch_nanos, point, quote
from tests.comparison import assert_same_rows, collect_rows, run_sql

parametrize_recordings = pytest.mark.parametrize(
    "folder", ["recording", "awkward"], indirect=True
)
MID_TEST = TEST_START + timedelta(hours=14, minutes=32)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def perturb_future_quotes(quotes):
    delta = when(col("ts_ns") >= to_epoch_nanos(MID_TEST), col("bid_size")).otherwise(0)
    return quotes.withColumn("ask_price", col("ask_price") + delta)


@parametrize_recordings
def test_every_minute_with_data_in_previous_minute_is_forecast(spark, folder):
    expected_sql = f"""
        WITH levels AS (SELECT symbol, minute_start, avg(ln(1 + bps)) AS level
                        FROM {shared_sql.TRADABLE_QUOTES} GROUP BY ALL)
        SELECT b.symbol, b.minute_start, a.level, b.level FROM levels a JOIN levels b
          ON a.symbol = b.symbol AND b.minute_start = a.minute_start + INTERVAL 1 MINUTE
        WHERE b.minute_start >= {shared_sql.timestamp_literal(TEST_START)}"""
    forecasts = collect_rows(research.spread_forecast_next_minute(spark, folder))
    assert_same_rows([row[:-1] for row in forecasts], run_sql(expected_sql, folder))
    assert np.isfinite([row[-1] for row in forecasts]).all()


def test_forecasts_beat_naive_baseline_without_lookahead(spark, recording):
    quotes = FEED_QUOTES.read(spark, recording).where(
        "bid_size > 0 AND ask_price >= bid_price"
    )
    forecasts = forecast.next_minute_forecasts(quotes, TEST_START)
    metrics = forecast.evaluate_forecasts(forecasts)
    assert metrics["mse"] < metrics["baseline_mse"]

    def filter_to_cutoff(df):
        return df.where(col("minute_start") <= MID_TEST).drop("actual_level")

    perturbed = forecast.next_minute_forecasts(
        perturb_future_quotes(quotes), TEST_START
    )
    assert not forecasts.where(col("minute_start") == MID_TEST).isEmpty()
    assert_same_rows(filter_to_cutoff(perturbed), filter_to_cutoff(forecasts))


def test_models_fall_back_to_baselines_without_training_data(spark):
    quotes = make_df(spark, [quote(0), quote(60, ask=101.0)])
    [row] = forecast.next_minute_forecasts(quotes, T0).collect()
    assert row.predicted_level == row.previous_level
    assert collect_rows(widening.predict_widenings(quotes, T0.date()).scored) == [
        (0, "AAA", True, 0.5)
    ]


def test_models_handle_constant_training_data(spark):
    quotes = make_df(spark, [quote(60 * minute) for minute in range(-20, 3)])
    metrics = forecast.evaluate_forecasts(forecast.next_minute_forecasts(quotes, T0))
    assert (metrics["n_forecasts"], metrics["mse"]) == (3, pytest.approx(0))
    assert widening.predict_widenings(quotes, T0.date()).quality()["mse"] == 0


def test_models_handle_identical_features_with_different_labels(spark):
    def make_history(symbol, ask):
        return [quote(-180, symbol=symbol), quote(-120, ask=ask, symbol=symbol)]

    quotes = make_df(
        spark,
        [*make_history("UP", 101.0), *make_history("DOWN", 100.1), quote(0), quote(60)],
    )
    assert (
        forecast.evaluate_forecasts(forecast.next_minute_forecasts(quotes, T0))["mse"]
        < 1
    )
    [row] = widening.predict_widenings(quotes, T0.date()).scored.collect()
    assert row.probability == pytest.approx(0.5)


@parametrize_recordings
def test_every_test_quote_with_a_successor_is_scored(spark, folder):
    expected_sql = f"""
        SELECT quote_id, symbol, lead(round(spread, 4)) OVER day > round(spread, 4) AS widened
        FROM {shared_sql.TRADABLE_QUOTES} WHERE quote_date >= {shared_sql.timestamp_literal(TEST_START)}
        WINDOW day AS (PARTITION BY symbol, quote_date ORDER BY ts_ns, quote_id)
        QUALIFY widened IS NOT NULL"""
    scored = collect_rows(research.spread_widening_classifier(spark, folder))
    assert_same_rows([row[:-1] for row in scored], run_sql(expected_sql, folder))
    assert all(0 < row[-1] < 1 for row in scored)


def test_classifier_beats_constant_baseline_without_lookahead(spark, recording):
    quotes = FEED_QUOTES.read(spark, recording).where(
        "bid_size > 0 AND ask_price >= bid_price"
    )
    result = widening.predict_widenings(quotes, TEST_START.date())
    metrics = result.quality()
    scored = result.scored.toPandas()
    assert metrics["auc"] >= 0.58
    assert metrics["mse"] < metrics["baseline_mse"]
    ranks = scored["probability"].rank()[scored["widened"]]
    n_positive = scored["widened"].sum()
    assert metrics["auc"] == pytest.approx(
        (ranks.mean() - (n_positive + 1) / 2) / (len(scored) - n_positive)
    )

    pre_cutoff_ids = quotes.where(col("ts_ns") < to_epoch_nanos(MID_TEST)).select(
        "quote_id"
    )
    perturbed = widening.predict_widenings(
        perturb_future_quotes(quotes), TEST_START.date()
    )
    actual, expected = (
        run.scored.join(pre_cutoff_ids, "quote_id").drop("widened")
        for run in (perturbed, result)
    )
    assert_same_rows(actual, expected)


@parametrize_recordings
def test_clusters_are_converged_ordered_and_deterministic(spark, folder):
    assignments = research.symbol_liquidity_clusters(spark, folder)
    features_sql = "symbol, avg(ln(1 + bps)), ln(count(*)), avg(ln(bid_price))"
    expected = run_sql(
        f"SELECT {features_sql} FROM {shared_sql.TRADABLE_QUOTES} GROUP BY 1", folder
    )
    assert_same_rows(assignments.drop("cluster_id"), expected)

    assignments_pdf = assignments.toPandas()
    features = assignments_pdf[list(clusters.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(assignments_pdf["cluster_id"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["spread_level"].is_monotonic_increasing
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(assignments_pdf["cluster_id"])
    repartitioned = FEED_QUOTES.read(spark, folder).repartition(5)
    assert_same_rows(clusters.cluster_by_liquidity(repartitioned), assignments)


@pytest.mark.parametrize(
    ("asks", "expected"),
    [
        ([], []),
        ([101, 101, 101], [0, 0, 0]),
        ([102, 101, 102, 101, 101], [1, 0, 1, 0, 0]),
        ([101, 101.001, 101.002, 150], [0, 1, 2, 3]),
    ],
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, asks, expected):
    rows = [
        quote(0, ask=float(ask), symbol=f"S{index}") for index, ask in enumerate(asks)
    ]
    assignments = clusters.cluster_by_liquidity(make_df(spark, rows)).orderBy("symbol")
    assert [row.cluster_id for row in assignments.collect()] == expected


def test_regimes_and_transition_probabilities_are_recovered(spark):
    rng = np.random.default_rng(3)
    switch_probs = (0.02, 0.1)
    rows = []
    true_labels = []
    for name, base_spread in {"cheap": 0.01, "dear": 2.0}.items():
        state = 0
        for second in range(8_000):
            state ^= int(rng.random() < switch_probs[state])
            spread = base_spread * np.exp(rng.normal(0.9 * state, 0.3))
            rows.append(
                point(second, None if second % 50 == 0 else spread, measurement=name)
            )
            true_labels.append(regimes.REGIMES[state])
    sequences = regimes.build_hourly_sequences(make_df(spark, rows, POINT_WRITE_SCHEMA))
    model = regimes.fit_regimes(sequences)
    assert 1 - model.transitions.diagonal() == pytest.approx(switch_probs, rel=0.2)
    assert (np.ptp(model.means), model.deviation) == pytest.approx((0.9, 0.3), rel=0.05)
    labels = (
        regimes.label_regimes(sequences, model)
        .orderBy("measurement", "point_time")
        .toPandas()
    )
    assert (labels["regime"] == true_labels).mean() > 0.97


@pytest.mark.parametrize("shift", [0, 1_800, 3_596])
def test_regime_probabilities_match_brute_force_across_hour_boundaries(spark, shift):
    model = regimes.RegimeModel(
        np.array([0.6, 0.4]),
        np.array([[0.9, 0.1], [0.3, 0.7]]),
        np.array([-0.2, 0.5]),
        0.5,
    )
    spreads = [1.0, 2.0, NAN, 0.7, 3.0, 1.1, 0.9, 2.5, 0.8, 1.9]
    times = [shift + second for second in (0, 1, 2, 3, 4, 5, 6, 3_600, 7_200, 7_201)]
    z = (
        np.log(spreads)[:, None] - np.nanmean(np.log(spreads)) - model.means
    ) / model.deviation
    emissions = np.nan_to_num(np.exp(-z * z / 2), nan=1)
    paths = np.array(list(product((0, 1), repeat=len(spreads))))
    transition_probs = model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
    weights = (
        model.start[paths[:, 0]]
        * transition_probs
        * emissions[range(len(spreads)), paths].prod(axis=1)
    )
    expected = list(zip(map(at, times), weights @ paths / weights.sum()))
    rows = [
        point(*pair, measurement=name) for pair in zip(times, spreads) for name in "ab"
    ]
    labels = regimes.label_regimes(
        regimes.build_hourly_sequences(make_df(spark, rows, POINT_WRITE_SCHEMA)), model
    )
    assert_same_rows(labels.select("point_time", "stressed_probability"), expected * 2)


def test_fit_regimes_raises_when_not_converged(spark):
    sequences = regimes.build_hourly_sequences(
        make_df(spark, [point(0, 1.0), point(1, 9.0)], POINT_WRITE_SCHEMA)
    )
    with pytest.raises(RuntimeError, match="converge"):
        regimes.fit_regimes(sequences, max_steps=1)


@parametrize_recordings
def test_every_stored_point_gets_a_regime(spark, folder):
    labelled = research.spread_regimes(spark, folder).where(
        "stressed_probability BETWEEN 0 AND 1"
    )
    columns = ("measurement", "point_time", "avg_spread")
    assert_same_rows(
        labelled.select(*columns), read_latest_points(spark, folder).select(*columns)
    )


def test_injected_anomalies_are_flagged_with_expected_main_trait(spark):
    rng = np.random.default_rng(5)
    rows = []
    for symbol, base_spread in {"TIGHT": 0.02, "WIDE": 3.0}.items():
        for second in np.cumsum(rng.uniform(0.5, 2, 500)):
            half_spread = base_spread * rng.uniform(0.4, 0.6)
            fields = {
                "symbol": symbol,
                "received_at": at(second + rng.uniform(0.01, 0.03)),
            }
            rows.append(quote(second, 100 - half_spread, 100 + half_spread, **fields))
    injected = {
        100: ("spread", {"bid_price": 98.5, "ask_price": 101.5}),
        200: ("spread", {"ask_price": NAN}),
        300: ("bid_size", {"bid_size": 2**31 - 1}),
        400: ("delay", {"received_at": at(90_000)}),
        999: ("price_move", {"bid_price": 197.0, "ask_price": 203.0}),
    }
    for index, (_, overrides) in injected.items():
        rows[index].update(overrides)
    flagged = anomalies.anomaly_scores(make_df(spark, rows)).where("needs_review")
    expected = [(index, feature) for index, (feature, _) in injected.items()]
    assert_same_rows(flagged.select("quote_id", "main_trait"), expected)


@pytest.mark.parametrize("n_quotes", [10, 29, 30])
def test_stub_quote_is_flagged_regardless_of_sample_size(spark, n_quotes):
    rows = [*map(quote, range(n_quotes - 1)), quote(n_quotes - 1, 0.01, 99_999.99)]
    flagged = anomalies.anomaly_scores(make_df(spark, rows)).where("needs_review")
    assert collect_rows(flagged.select("quote_id")) == [(n_quotes - 1,)]


@parametrize_recordings
def test_every_quote_gets_a_finite_score(spark, folder):
    scores = research.quote_anomaly_scores(spark, folder)
    scored = scores.where("anomaly_score BETWEEN 0 AND 1e6 AND main_trait IS NOT NULL")
    assert_same_rows(
        scored.select("quote_id"), FEED_QUOTES.read(spark, folder).select("quote_id")
    )
