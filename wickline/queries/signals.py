"""Queries for user-facing asset data: signal, trend, risk and history."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models.boosting import STANDARD, Boosting
from wickline.operators import registry, signals
from wickline.operators.features import build_asset_features, compute_latest_features
from wickline.operators.indicators import to_price_series
from wickline.plans import serving
from wickline.queries.common import (
    candles,
    load_close_prices,
    load_indicators,
    build_lake_with_model,
    table,
)


def latest_signals(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Build the signal table: direction, confidence, risk and trend for every registered asset."""
    lake = build_lake_with_model(spark, folder, settings)
    assets = table(spark, folder, "assets")
    return serving.publish_signals(assets, lake.features, lake.models, lake.signals)


def answer_signal_requests(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Return the current signal for each logged request, or a rejection for an unsupported coin."""
    requests = table(spark, folder, "signal_requests")
    return signals.build_request_responses(
        requests, latest_signals(spark, folder, settings)
    )


def latest_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest feature row and risk level for each coin."""
    return signals.get_latest_per_coin(
        compute_latest_features(load_close_prices(spark, folder))
    )


def normalized_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered asset's last seven prices, normalized to a 0-100 scale."""
    prices = to_price_series(candles(spark, folder))
    return signals.normalized_trend(prices, table(spark, folder, "assets"))


def signal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the signal implied by each stored prediction."""
    predictions = table(spark, folder, "past_predictions")
    return signals.signal_history(predictions, load_indicators(spark, folder))


def asset_history_lookup(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return the full feature history of the named asset, defaulting to the most requested one."""
    if name is None:
        name = registry.get_most_requested_coin(table(spark, folder, "signal_requests"))
    return build_asset_features(candles(spark, folder), name)


def features_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested asset's price and risk as of each request's timestamp."""
    requests = table(spark, folder, "signal_requests")
    assets = table(spark, folder, "assets")
    return signals.features_at_request_time(
        requests, load_indicators(spark, folder), assets
    )
