"""Queries for indicators and resampled series beyond the model's features."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import alignment, bars, clock_time, indicators
from wickline.operators.features import feature_table
from wickline.queries.common import candles, load_close_prices, table
from wickline.queries.landing import observed_caps
from wickline.workspace import checkpoint_df


def candle_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Resample candles into four-hour, daily and weekly bars."""
    return bars.resample_candles(candles(spark, folder))


def forward_filled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill price and market cap for every hour of each asset's history."""
    return alignment.forward_filled_prices(load_close_prices(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages and the average gain and loss used for RSI."""
    return indicators.moving_averages(load_close_prices(spark, folder))


def smoothed_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and smoothed RSI over each asset's full history."""
    return indicators.compute_smoothed_indicators(load_close_prices(spark, folder))


def clock_time_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute momentum, volume and volatility over time-based rather than row-based windows."""
    return clock_time.clock_time_indicators(load_close_prices(spark, folder))


def trade_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price change, volatility, RSI and quantity indicators for each tick."""
    return indicators.trade_indicators(table(spark, folder, "trades"))


def features_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute model features for the registered assets from their ticks."""
    trades = table(spark, folder, "trades")
    assets = table(spark, folder, "assets")
    hourly_candles = alignment.named_trade_candles(
        trades, assets, observed_caps(spark, folder)
    )
    return feature_table(checkpoint_df(hourly_candles))
