"""OHLCV bars, aggregated from trades or resampled from shorter bars."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wickline.functions.numbers import is_finite
from wickline.functions.times import floor_to_hours

TRADE_KEY = ("symbol", "trade_id")
TRADE_ORDER = ("trade_time", "trade_id")

BAR_HOURS = {"4h": 4, "1d": 24, "1w": 168}
# Hours from the Unix epoch to the first Monday, used to align weekly bars to Mondays.
_FIRST_MONDAY_OFFSET_HOURS = 96


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Drop duplicate trades by symbol and trade ID."""
    return trades.dropDuplicates(list(TRADE_KEY))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite price and quantity, then deduplicate them."""
    return deduplicate_trades(
        trades.filter(is_finite(col("price")) & is_finite(col("quantity")))
    )


def aggregate_trades(trades: DataFrame, hours: int = 1) -> DataFrame:
    """Aggregate `filter_valid_trades` output into one bar per symbol and non-empty period."""
    sort_key = struct(*TRADE_ORDER)
    bar_start = floor_to_hours(col("trade_time"), hours, _FIRST_MONDAY_OFFSET_HOURS)
    return trades.groupBy("symbol", bar_start.alias("open_time")).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trade_count"),
    )


def candles_from_trades(trades: DataFrame, hours: int = 1) -> DataFrame:
    """Build bars from raw trades, which may be duplicated, late or missing a price."""
    return aggregate_trades(filter_valid_trades(trades), hours)


def resample_candles(
    candles: DataFrame, bar_hours: Mapping[str, int] = BAR_HOURS
) -> DataFrame:
    """Resample candles to each size in `bar_hours`, keeping each bar's last non-null market cap.

    Candles are aggregated once, to the shortest size; every size is then rolled up from those bars.
    """
    min_hours = min(bar_hours.values())
    if any(hours % min_hours for hours in bar_hours.values()):
        raise ValueError(
            f"Every bar size must be a multiple of the shortest: {dict(bar_hours)}"
        )

    def bar_start(hours: int) -> Column:
        return floor_to_hours(
            col("open_time"), hours, _FIRST_MONDAY_OFFSET_HOURS
        ).alias("bar_start")

    with_count = candles.withColumn("candle_count", lit(1))
    base_bars = with_count.groupBy("crypto", bar_start(min_hours)).agg(
        *_bar_aggregates()
    )
    periods = [
        struct(lit(name).alias("bar_size"), bar_start(n))
        for name, n in bar_hours.items()
    ]
    exploded = base_bars.withColumnRenamed("bar_start", "open_time").select(
        "*", inline(array(*periods))
    )
    return exploded.groupBy("crypto", "bar_size", "bar_start").agg(*_bar_aggregates())


def _bar_aggregates() -> list[Column]:
    market_cap_time = when(col("market_cap").isNotNull(), col("open_time"))
    return [
        min_by("open_price", "open_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        max_by("market_cap", market_cap_time).alias("market_cap"),
        F.sum("candle_count").alias("candle_count"),
    ]
