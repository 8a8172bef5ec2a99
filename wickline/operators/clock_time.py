"""Indicators over time-based windows, so that gaps in the data do not lengthen a window.

Rows are partitioned by asset and 30-day block. Every window frame expands from one end of its
partition, so the cost per candle is independent of candle density.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    last,
    lit,
    max_by,
    pmod,
    unix_micros,
    when,
)

from wickline.functions.numbers import addition_error, percent_change
from wickline.functions.times import MICROS_PER_HOUR, to_epoch_hour
from wickline.operators.indicators import (
    CHANGE_SPANS,
    HOURS_PER_DAY,
    HOURS_PER_MONTH,
    to_price_series,
)
from wickline.operators.rolling import pooled_deviation, with_moments


def clock_time_indicators(candles: DataFrame) -> DataFrame:
    """Compute momentum, 24-hour volume and 30-day volatility from stored or checkpointed candles."""
    bucketed = _assign_time_blocks(to_price_series(candles, "volume"))
    indicators = _with_volatility(_with_daily_volume(_with_changes(bucketed)))
    return indicators.filter(col("_age") == 0).select(
        "crypto",
        "timestamp",
        "price_usd",
        *CHANGE_SPANS,
        "volume_24h",
        "candles_24h",
        "volatility_30d",
    )


def _assign_time_blocks(prices: DataFrame) -> DataFrame:
    """Assign candles to their own block (`_age` 0) and replicate them into the next (`_age` 1).

    Each block also gets the last close from before the previous block, which is the reference
    price for momentum after a long gap.
    """
    source_block = floor(to_epoch_hour(col("timestamp")) / HOURS_PER_MONTH)
    block_closes = prices.groupBy("crypto", source_block.alias("_block")).agg(
        F.max("timestamp").alias("timestamp"),
        max_by("price_usd", "timestamp").alias("price_usd"),
    )
    block_window = Window.partitionBy("crypto").orderBy("_block")
    older_blocks = block_window.rangeBetween(Window.unboundedPreceding, -2)
    older_closes = block_closes.withColumns(
        {name: last(name).over(older_blocks) for name in ("timestamp", "price_usd")}
    )
    return (
        prices.withColumn("_block", explode(array(source_block, source_block + 1)))
        .unionByName(
            older_closes.filter(col("timestamp").isNotNull()), allowMissingColumns=True
        )
        .withColumns(
            {"_age": col("_block") - source_block, "_micros": unix_micros("timestamp")}
        )
    )


def _range_window_until(offset_micros: int) -> WindowSpec:
    """Return a range window from a block's first row to `offset_micros` before the current row."""
    time_window = Window.partitionBy("crypto", "_block").orderBy("_micros")
    return time_window.rangeBetween(Window.unboundedPreceding, -offset_micros)


def _with_changes(df: DataFrame) -> DataFrame:
    lagged_prices = {
        name: last("price_usd").over(_range_window_until(hours * MICROS_PER_HOUR))
        for name, hours in CHANGE_SPANS.items()
    }
    changes = {
        name: percent_change(col("price_usd"), col(name)) for name in lagged_prices
    }
    return df.withColumns(lagged_prices).withColumns(changes)


def _with_daily_volume(df: DataFrame) -> DataFrame:
    """Add the trailing 24-hour volume and candle count, as differences of running totals.

    Uses compensated summation: rounding errors are accumulated and added back. Otherwise one very
    large volume would cause precision loss for every later day in its block.
    """
    day_micros = HOURS_PER_DAY * MICROS_PER_HOUR

    def running_total(col_name: str, offset_micros: int = 0) -> Column:
        return coalesce(
            F.sum(col_name).over(_range_window_until(offset_micros)), lit(0.0)
        )

    totals = {
        "_now": running_total("volume"),
        "_before": running_total("volume", 1),
        "_yesterday": running_total("volume", day_micros),
        "candles_24h": count("*").over(_range_window_until(0))
        - count("*").over(_range_window_until(day_micros)),
    }
    rounding_error = addition_error(col("_before"), col("volume"))
    volume = (col("_now") - col("_yesterday")) + (
        running_total("_lost") - running_total("_lost", day_micros)
    )
    with_volume = (
        df.withColumns(totals)
        .withColumn("_lost", rounding_error)
        .withColumn("volume_24h", volume)
    )
    return with_volume.select(*df.columns, "volume_24h", "candles_24h")


def _with_volatility(df: DataFrame) -> DataFrame:
    """Add 30-day volatility by pooling moments from the current and previous blocks.

    The current block contributes its candles up to the current row. The previous block contributes
    those under 30 days old, i.e. with a greater in-block offset (`_phase`) than the current row.
    """
    price, age = col("price_usd"), col("_age")
    tail_window = (
        Window.partitionBy("crypto", "_block")
        .orderBy(desc("_phase"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    df = with_moments(df, "_head", when(age == 0, price), _range_window_until(0))
    df = df.withColumn(
        "_phase", pmod("_micros", lit(HOURS_PER_MONTH * MICROS_PER_HOUR))
    )
    df = with_moments(df, "_tail", when(age == 1, price), tail_window)
    return df.withColumn("volatility_30d", pooled_deviation(col("_head"), col("_tail")))
