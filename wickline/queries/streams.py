"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models.boosting import STANDARD, Boosting
from wickline.models.store import ModelStore
from wickline.queries.common import build_lake_with_model, get_raw_candles_path, table
from wickline.sources.tables import Tables
from wickline.streaming.candles import (
    CleanCandleStream,
    FeatureStream,
    LoadMonitorStream,
    SignalStream,
)
from wickline.streaming.feeds import (
    CandlePageStream,
    MarketBoardStream,
    TradeCandleStream,
)
from wickline.workspace import create_scratch_folder


def stream_candle_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally decode exchange pages into raw candles labeled with their asset name."""
    job = CandlePageStream(
        spark, create_scratch_folder(spark), table(spark, folder, "assets")
    )
    return job.catch_up(Tables(spark, folder).path("candle_pages"))


def stream_clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the clean layer as raw files arrive."""
    return CleanCandleStream(spark, create_scratch_folder(spark)).catch_up(
        get_raw_candles_path(spark, folder)
    )


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected rows into the feature table as raw files arrive."""
    job = FeatureStream(
        spark, create_scratch_folder(spark), table(spark, folder, "assets")
    )
    return job.catch_up(get_raw_candles_path(spark, folder))


def stream_signals(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Update each asset's signal with a previously saved model as raw files arrive."""
    model = ModelStore(
        spark, build_lake_with_model(spark, folder, settings).models
    ).load()
    return SignalStream(spark, create_scratch_folder(spark), model).catch_up(
        get_raw_candles_path(spark, folder)
    )


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track the data quality and lateness of incoming raw rows per asset and load date."""
    return LoadMonitorStream(spark, create_scratch_folder(spark)).catch_up(
        get_raw_candles_path(spark, folder)
    )


def stream_trade_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a tick stream with late and duplicate trades into hourly candles."""
    job = TradeCandleStream(spark, create_scratch_folder(spark))
    return job.catch_up(Tables(spark, folder).path("trades"))


def stream_market_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 coins by market cap, using each coin's latest quote across all feeds."""
    job = MarketBoardStream(spark, create_scratch_folder(spark))
    return job.catch_up(Tables(spark, folder).path("market_snapshots"))
