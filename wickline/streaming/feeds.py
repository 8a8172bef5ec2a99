"""Streaming jobs over exchange and aggregator feeds: candle pages, trades and market snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.times import floor_to_hours, to_epoch_hour
from wickline.operators.alignment import PAGE_ORDER
from wickline.operators.bars import TRADE_KEY, aggregate_trades, filter_valid_trades
from wickline.operators.boards import BOARD_SIZE, get_latest_quotes, top_by_market_cap
from wickline.operators.joins import materialize_lookup, never_broadcast
from wickline.schemas import CANDLE_KEY, CANDLE_NUMERIC_COLUMNS, TRADES
from wickline.sources.folders import Folder
from wickline.sources.keyed_layers import KeyedLayer, truncate_to_month
from wickline.sources.layers import Layer
from wickline.sources.responses import decode_candle_pages, decode_quotes
from wickline.sources.tables import repartition_responses
from wickline.streaming.job import StreamJob
from wickline.workspace import checkpoint_df

_BAR_KEY = ["symbol", "open_time"]
_BOARD_QUOTE_COLUMNS = (
    "coin_id",
    "name",
    "symbol",
    "current_price",
    "market_cap",
    "change_24h_pct",
)


class CandlePageStream(StreamJob):
    """Upserts the latest fetched version of each registered asset's candles, as raw strings."""

    source = "candle_pages"

    def __init__(self, spark: SparkSession, folder: str, assets: DataFrame):
        super().__init__(spark, folder)
        self.candles = KeyedLayer(
            spark, f"{folder}/candles", CANDLE_KEY, truncate_to_month("open_time")
        )
        self.names = assets.select(col("exchange_symbol").alias("symbol"), "crypto")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        asset_candles = decode_candle_pages(repartition_responses(batch_df)).join(
            self.names, "symbol"
        )
        versions = asset_candles.select(
            *CANDLE_KEY, *CANDLE_NUMERIC_COLUMNS, "close_time", *PAGE_ORDER
        )
        self.candles.merge(versions, PAGE_ORDER)

    def read(self) -> DataFrame:
        candles = self.candles.read()
        return candles.select(
            *CANDLE_KEY, *CANDLE_NUMERIC_COLUMNS, "close_time", "page_id", "fetched_at"
        )


class TradeCandleStream(StreamJob):
    """Maintains hourly bars that stay correct when trades are late or duplicated.

    Trades are stored deduplicated, partitioned by hour and sorted by symbol. A duplicate has the
    same timestamp as its original, so a batch reads only the affected hour partitions and
    rebuilds only the affected bars.
    """

    source = "trades"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trades = Folder(spark, f"{folder}/trades")
        self.bars = KeyedLayer(
            spark, f"{folder}/bars", _BAR_KEY, truncate_to_month("open_time")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bar_keys = materialize_lookup(
            _with_bar_open_time(batch_df).select(*_BAR_KEY).distinct()
        )
        existing_trades = checkpoint_df(self.stored_trades(bar_keys))
        new_trades = checkpoint_df(
            filter_valid_trades(batch_df).join(
                never_broadcast(existing_trades), list(TRADE_KEY), "left_anti"
            )
        )
        # A partial append is safe: replaying the batch writes only the missing trades.
        trades_with_hour = new_trades.withColumn(
            "hour", to_epoch_hour(col("trade_time"))
        ).hint("rebalance", "hour")
        writer = trades_with_hour.sortWithinPartitions(
            "hour", "symbol"
        ).write.partitionBy("hour")
        writer.mode("append").parquet(self.trades.path)

        existing_bars = None
        if self.bars.is_published():
            existing_bars = self.bars.read(self.bars.periods_of(bar_keys)).join(
                bar_keys, _BAR_KEY, "left_semi"
            )
        self.bars.update(
            existing_bars, aggregate_trades(existing_trades.unionByName(new_trades))
        )

    def stored_trades(self, bar_keys: DataFrame) -> DataFrame:
        """Read the stored trades for `bar_keys`, which should already be materialized.

        Collecting the distinct hours is safe because their count is bounded by the time range.
        """
        hours = bar_keys.select(to_epoch_hour(col("open_time"))).distinct().collect()
        partitions = (
            self.trades.child(f"hour={hour}")
            for (hour,) in hours
            if self.trades.exists()
        )
        paths = [partition.path for partition in partitions if partition.exists()]
        candidate_trades = _with_bar_open_time(
            self.spark.read.schema(TRADES).parquet(*paths)
        )
        return candidate_trades.join(bar_keys, _BAR_KEY, "left_semi").drop("open_time")

    def read(self) -> DataFrame:
        return self.bars.read()


def _with_bar_open_time(trades: DataFrame) -> DataFrame:
    return trades.withColumn("open_time", floor_to_hours(col("trade_time")))


class MarketBoardStream(StreamJob):
    """Keeps each coin's latest quote in streaming state and publishes the top N by market cap."""

    source = "market_snapshots"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, size: int = BOARD_SIZE):
        super().__init__(spark, folder)
        self.board = Layer(spark, f"{folder}/board")
        self.size = size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_quotes(decode_quotes(stream_df, _BOARD_QUOTE_COLUMNS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        top_coins = top_by_market_cap(batch_df, "coin_id", "board_rank", self.size)
        self.board.replace(
            top_coins.select("board_rank", *_BOARD_QUOTE_COLUMNS, "fetched_at")
        )

    def read(self) -> DataFrame:
        return self.board.read()
