"""Unit tests for candle cleaning, time alignment and indicators."""

import random

import pytest
from pyspark.sql.functions import col, isnull, when

from tests.support import (
    assert_same_rows,
    at,
    create_candle_df,
    collect_column,
    create_df,
    make_raw_candle,
    collect_records,
)
from wickline import schemas
from wickline.operators import bars, cleaning, features, indicators
from wickline.operators.clock_time import clock_time_indicators


def random_walk(length, seed=5):
    rng, price = random.Random(seed), 100.0
    return [price := price * rng.uniform(0.99, 1.01) for _ in range(length)]


def test_deduplication_picks_latest_version_even_if_incomplete(spark):
    raw_rows = [
        make_raw_candle(1, "A", 0, "10", loaded=2),
        make_raw_candle(0, "A", 0, "11", loaded=3),
        make_raw_candle(2, "A", 1, "10", loaded=3),
        make_raw_candle(3, "A", 1, "-", loaded=3),
        make_raw_candle(4, "a", 1, "12", loaded=3, high_price=None),
    ]
    cleaned_df = cleaning.clean_candles(create_df(spark, raw_rows, schemas.RAW_CANDLES))
    result_df = cleaned_df.select(
        "crypto", "close_price", isnull("high_price")
    ).orderBy("crypto")
    assert result_df.collect() == [("A", 11.0, False), ("a", 12.0, True)]


def test_features_for_short_series(spark):
    features_df = features.feature_table(
        create_candle_df(spark, {"b": [10, 11, 13, 12, 12], "C": [1]})
    )
    assert features_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.FEATURES
    ]
    rows = collect_records(features_df.filter("crypto = 'b'"), "timestamp")
    expected = {
        "change_1h_pct": [None, 10, 18.181818, -7.692308, 0],
        "change_24h_pct": [None] * 5,
        "volatility_30d": [None, 0.707107, 1.527525, 1.290994, 1.140175],
        "rsi_14": [100, 100, 100, 75, 75],
        "volume_24h": [1, 3, 6, 10, 15],
        "crypto_encoded": [1] * 5,
        "hour": [0, 1, 2, 3, 4],
        "day_of_week": [1] * 5,
    }
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values, abs=1e-6), name


def test_features_have_no_lookahead_bias(spark):
    prices = random_walk(900)
    full_df = features.build_indicator_table(create_candle_df(spark, {"A": prices}))
    truncated_df = features.build_indicator_table(
        create_candle_df(spark, {"A": prices[:800]})
    )
    assert collect_records(full_df, "timestamp")[:800] == collect_records(
        truncated_df, "timestamp"
    )


def test_latest_indicators_match_full_computation(spark):
    candles_df = create_candle_df(spark, {"A": random_walk(1000)})
    expected_df = features.build_indicator_table(candles_df).filter(
        col("timestamp") == at(999)
    )
    assert_same_rows(features.compute_latest_indicators(candles_df), expected_df)


def test_time_based_windows_match_row_based_windows_without_gaps(spark):
    candles_df = create_candle_df(spark, {"A": random_walk(1600), "Peg": [0.1] * 800})
    time_based_df = clock_time_indicators(candles_df).drop("candles_24h")
    assert_same_rows(
        time_based_df,
        features.build_indicator_table(candles_df).select(*time_based_df.columns),
    )


def test_rolling_volume_keeps_precision_after_outlier(spark):
    volume = when(col("open_time") == at(3), 1e19).otherwise(0.1)
    candles_df = create_candle_df(spark, {"A": [1] * 100}).withColumn("volume", volume)
    volumes_after_outlier = collect_column(
        clock_time_indicators(candles_df), "volume_24h", "timestamp"
    )[27:]
    assert volumes_after_outlier == pytest.approx([2.4] * 73, rel=1e-12)


def reference_indicators(prices):
    short_ema = long_ema = previous_price = prices[0]
    avg_gain = avg_loss = 0.0
    for price in prices:
        short_ema += 2 / 25 * (price - short_ema)
        long_ema += 2 / 169 * (price - long_ema)
        avg_gain = (13 * avg_gain + max(price - previous_price, 0)) / 14
        avg_loss = (13 * avg_loss + max(previous_price - price, 0)) / 14
        previous_price = price
        yield short_ema, long_ema, (
            100 * avg_gain / (avg_gain + avg_loss) if avg_loss else 100
        )


@pytest.mark.parametrize("large", [False, True])
def test_smoothed_indicators_match_reference(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    series = {
        "Long": random_walk(13_000),
        "Peg": [1, 3, 2, *[2] * 9000],
        "Rising": [-2, 0, 5],
        "Single": [7],
    }
    rows = collect_records(
        indicators.compute_smoothed_indicators(create_candle_df(spark, series)),
        "crypto",
        "timestamp",
    )
    actual = [
        row[name] for row in rows for name in ("ema_24", "ema_168", "smoothed_rsi_14")
    ]
    expected = [
        value
        for prices in series.values()
        for row in reference_indicators(prices)
        for value in row
    ]
    assert actual == pytest.approx(expected, rel=1e-10)


def test_missing_and_non_finite_model_inputs_default_to_zero(spark):
    rows = [("ALDER", at(0), float("inf"), 4.0), ("Unknown", at(0), None, float("nan"))]
    partial_df = create_df(
        spark,
        rows,
        "crypto string, timestamp timestamp, market_cap double, rsi_14 double",
    )
    assets_df = create_df(
        spark, [{"crypto": "Alder", "frozen_code": 7}], schemas.ASSETS
    )
    imputed_rows = collect_records(
        features.serving_inputs(partial_df, assets_df), "crypto"
    )
    assert [[row[name] for name in schemas.MODEL_INPUTS] for row in imputed_rows] == [
        [0, 0, 0, 0, 0, 4, 0, 7, 0, 0, 0],
        [0, 0, 0, 0, 0, 0, 0, -1, 0, 0, 0],
    ]


def test_resample_rejects_bar_sizes_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiple"):
        bars.resample_candles(create_candle_df(spark, {"A": [1]}), {"4h": 4, "6h": 6})


def test_latest_indicators_limit_sliding_window_input_to_one_week(spark, monkeypatch):
    lengths = (1, 2, 168, 169, 720)
    input_row_counts = []
    original_with_moves = indicators.with_moves
    candles_df = create_candle_df(
        spark, {f"A{length}": random_walk(length) for length in lengths}
    )
    expected = {
        row.crypto: row
        for row in sorted(features.build_indicator_table(candles_df).collect())
    }

    def spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_with_moves(df, *args, **kwargs)

    monkeypatch.setattr(indicators, "with_moves", spy)
    assert sorted(features.compute_latest_indicators(candles_df).collect()) == [
        *expected.values()
    ]
    assert input_row_counts == [
        sum(min(length, indicators.HOURS_PER_WEEK + 1) for length in lengths)
    ]
