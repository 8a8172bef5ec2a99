"""Queries that decode and time-align landed API responses and ticks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import alignment, bars
from wickline.plans import ingest
from wickline.queries.common import AS_OF, create_scratch_lake, table
from wickline.sources import responses
from wickline.sources.tables import Tables


def decode_candle_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all candles from the valid exchange pages, including duplicates."""
    return responses.decode_candle_pages(table(spark, folder, "candle_pages"))


def candle_history_scan(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's last year of candles, deduplicating overlapping and retried pages."""
    return alignment.candle_history(decode_candle_pages(spark, folder), as_of)


def decode_cap_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently fetched market cap observation for each coin and timestamp."""
    decoded_caps = responses.decode_cap_responses(table(spark, folder, "cap_responses"))
    return alignment.cap_series(decoded_caps)


def decode_market_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the valid market polls into typed records, including sparklines."""
    return responses.decode_quotes(table(spark, folder, "market_snapshots"))


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that must be refetched, with their rejection reasons."""
    table_names = ("candle_pages", "cap_responses", "market_snapshots")
    return responses.rejected_responses(
        {name: table(spark, folder, name) for name in table_names}
    )


def observed_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `decode_cap_series` rows, materialized for operators that scan them repeatedly."""
    return ingest.observed_caps(table(spark, folder, "cap_responses"))


def hourly_cap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill irregular market cap observations onto an hourly grid."""
    return alignment.hourly_cap_grid(observed_caps(spark, folder))


def common_range_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the sources' time overlap and the candles trimmed or missing a cap, per asset."""
    history = candle_history_scan(spark, folder, as_of)
    caps = observed_caps(spark, folder)
    return alignment.common_range_report(table(spark, folder, "assets"), history, caps)


def ingest_raw_layer(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest a year of the scheduled assets' candles and market caps, and return the raw layer."""
    lake = create_scratch_lake(spark)
    return ingest.build_raw_layer(Tables(spark, folder), lake.raw, lake.reports, as_of)


def asset_lake_build(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the scheduled assets' typed candles partitioned by asset, and read them back."""
    lake = create_scratch_lake(spark)
    return ingest.build_asset_lake(
        Tables(spark, folder), lake.by_asset, lake.reports, as_of
    ).read()


def candles_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ticks into hourly bars."""
    return bars.candles_from_trades(table(spark, folder, "trades"))


def trades_with_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with its asset name and the latest market cap as of the trade time."""
    trades = table(spark, folder, "trades")
    assets = table(spark, folder, "assets")
    return alignment.trades_with_market_cap(
        trades, assets, observed_caps(spark, folder)
    )
