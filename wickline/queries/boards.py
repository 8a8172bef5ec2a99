"""Queries for market boards and rankings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import boards
from wickline.plans import serving
from wickline.queries.common import AS_OF, candles, create_scratch_lake, table
from wickline.sources.responses import decode_polls, rejected_responses
from wickline.sources.tables import Tables
from wickline.workspace import checkpoint_df


def _load_polls(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return checkpoint_df(
        decode_polls(table(spark, folder, "market_snapshots"), columns)
    )


def market_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's current top coins, with display labels."""
    return serving.publish_market_board(
        Tables(spark, folder), create_scratch_lake(spark).board
    )


def feed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each board's status badge data: last update time and whether polling is failing."""
    snapshots = table(spark, folder, "market_snapshots")
    return boards.feed_status(
        snapshots, rejected_responses({"market_snapshots": snapshots})
    )


def board_search(spark: SparkSession, folder: str) -> DataFrame:
    """Match each search against the board the user was viewing at the time."""
    polls = _load_polls(spark, folder, "coin_id", "name", "symbol")
    return boards.search_boards(table(spark, folder, "board_searches"), polls)


def board_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coins that entered, left or changed rank on a board between consecutive polls."""
    return boards.compute_rank_changes(_load_polls(spark, folder, "coin_id"))


def board_from_candles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 100 coins by market cap from the stored candles, with a 7-day sparkline."""
    assets = table(spark, folder, "assets")
    return boards.board_from_candles(candles(spark, folder), assets, as_of)


def daily_top_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 coins by market cap for each day of history."""
    return boards.daily_top_market_cap(candles(spark, folder))
