"""Technical indicators over candles and trades.

Spans are row-based (see `clock_time` for time-based windows), include the current row and are
truncated at the start of a series. No indicator looks ahead. Candle inputs are scanned more than
once (see `series`), so they should be stored or checkpointed.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lag, lit, when

from wickline.functions.numbers import percent_change
from wickline.operators.bars import TRADE_ORDER, filter_valid_trades
from wickline.operators.rolling import (
    pooled_deviation,
    pooled_mean,
    with_linear_recurrences,
    with_rolling_statistic,
)
from wickline.operators.series import (
    ROW_NUMBER_COL,
    SeriesSpec,
    find_skewed_keys,
    over_series,
    profile_key_skew,
    with_position,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
HOURS_PER_MONTH = 30 * HOURS_PER_DAY
RSI_SPAN = 14
AVG_GAIN_COL = f"avg_gain_{RSI_SPAN}"
AVG_LOSS_COL = f"avg_loss_{RSI_SPAN}"
CHANGE_SPANS = {
    "change_1h_pct": 1,
    "change_24h_pct": HOURS_PER_DAY,
    "change_7d_pct": HOURS_PER_WEEK,
}


def with_moves(
    rows: DataFrame,
    series: SeriesSpec,
    price: str,
    changes: Mapping[str, int] | None = None,
    **other_windows: Column,
) -> DataFrame:
    """Add `gain`, `loss`, and a percent change column for each name and row span in `changes`.

    Gain and loss are the increase and decrease from the previous price. Both are non-negative, and
    0 on the first row. `other_windows` over the same series are computed in the same pass.
    """
    changes = changes or {}
    lag_names = {span: f"_price_{span}_back" for span in {1, *changes.values()}}
    lags = {
        name: lag(price, span).over(series.window) for span, name in lag_names.items()
    }
    current = col(price)
    previous = col(lag_names[1])
    change_exprs = {
        **{
            name: percent_change(current, col(lag_names[span]))
            for name, span in changes.items()
        },
        "gain": greatest(current - previous, lit(0.0)),
        "loss": greatest(previous - current, lit(0.0)),
    }
    return (
        rows.withColumns({**lags, **other_windows})
        .withColumns(change_exprs)
        .drop(*lags)
    )


def with_avg_gain_loss(rows: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add simple moving averages of `gain` and `loss` over the last `RSI_SPAN` rows."""
    rsi_window = series.last(RSI_SPAN)
    return rows.withColumns(
        {
            AVG_GAIN_COL: avg("gain").over(rsi_window),
            AVG_LOSS_COL: avg("loss").over(rsi_window),
        }
    )


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI (0 to 100). It is 100 when there are no losses, even for a flat series."""
    return when(avg_loss == 0, 100.0).otherwise(
        100 * (avg_gain / (avg_gain + avg_loss))
    )


def with_short_indicators(
    rows: DataFrame,
    series: SeriesSpec,
    price: str,
    size: str,
    changes: Mapping[str, int],
) -> DataFrame:
    """Add the `changes` columns, `rsi`, 24-row `turnover` and `series.numbering`."""
    turnover = F.sum(size).over(series.last(HOURS_PER_DAY))
    with_changes = with_moves(
        rows, series, price, changes, turnover=turnover, **series.numbering
    )
    return (
        with_avg_gain_loss(with_changes, series)
        .withColumn(
            "rsi", relative_strength_index(col(AVG_GAIN_COL), col(AVG_LOSS_COL))
        )
        .drop("gain", "loss", AVG_GAIN_COL, AVG_LOSS_COL)
    )


def with_core_indicators(
    rows: DataFrame,
    series: SeriesSpec,
    price: str,
    size: str,
    changes: Mapping[str, int],
) -> DataFrame:
    """Add the `changes` columns, 720-row `volatility`, `rsi` and 24-row `turnover`.

    RSI uses simple averages of gains and losses. Volatility is the standard deviation of the price
    itself, not of returns.
    """
    indicators = with_short_indicators(rows, series, price, size, changes)
    with_volatility = with_rolling_statistic(
        indicators, "volatility", pooled_deviation, price, series, HOURS_PER_MONTH
    )
    return with_volatility.drop(ROW_NUMBER_COL)


def trade_indicators(trades: DataFrame) -> DataFrame:
    """Compute the core indicators for every valid trade."""

    def add_indicators(rows: DataFrame, series: SeriesSpec) -> DataFrame:
        return with_core_indicators(
            rows, series, "price", "quantity", {"change_pct": 1}
        )

    skew_profile = profile_key_skew(trades, "symbol")
    indicators = over_series(
        filter_valid_trades(trades),
        "symbol",
        TRADE_ORDER,
        HOURS_PER_MONTH - 1,
        add_indicators,
        *skew_profile,
    )
    return indicators.select(
        "symbol",
        "trade_id",
        "trade_time",
        "price",
        "change_pct",
        col("volatility").alias(f"volatility_{HOURS_PER_MONTH}"),
        col("rsi").alias(f"rsi_{RSI_SPAN}"),
        col("turnover").alias(f"quantity_{HOURS_PER_DAY}"),
    )


def to_price_series(candles: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `crypto`, open time as `timestamp`, close price as `price_usd`, and `extra_cols`."""
    return candles.select(
        "crypto",
        col("open_time").alias("timestamp"),
        col("close_price").alias("price_usd"),
        *extra_cols,
    )


def moving_averages(
    candles: DataFrame,
    spans: Sequence[int] = (HOURS_PER_DAY, HOURS_PER_WEEK, HOURS_PER_MONTH),
) -> DataFrame:
    """Compute simple moving averages of the close, plus the gains and losses used for RSI."""

    def add_averages(rows: DataFrame, series: SeriesSpec) -> DataFrame:
        # For spans up to a day, recomputing a sliding frame is cheaper than the extra sorts that avoid it.
        short_smas = {
            f"sma_{n}": avg("price_usd").over(series.last(n))
            for n in spans
            if n <= HOURS_PER_DAY
        }
        rows = with_moves(rows, series, "price_usd", **short_smas, **series.numbering)
        rows = with_avg_gain_loss(rows, series)
        for span in spans:
            if span > HOURS_PER_DAY:
                rows = with_rolling_statistic(
                    rows, f"sma_{span}", pooled_mean, "price_usd", series, span
                )
        return rows

    lookback = max(*spans, RSI_SPAN)
    averages = over_series(
        to_price_series(candles), "crypto", ["timestamp"], lookback, add_averages
    )
    sma_cols = (f"sma_{span}" for span in spans)
    return averages.select(
        "crypto", "timestamp", *sma_cols, "gain", "loss", AVG_GAIN_COL, AVG_LOSS_COL
    )


def compute_smoothed_indicators(
    candles: DataFrame, spans: Sequence[int] = (HOURS_PER_DAY, HOURS_PER_WEEK)
) -> DataFrame:
    """Compute exponential moving averages of the close and Wilder's RSI over each full history.

    Each EMA is seeded with the first close; smoothed gains and losses are seeded with 0.
    """
    skewed_keys = find_skewed_keys(candles, "crypto")
    indexed = with_position(
        to_price_series(candles), "crypto", ["timestamp"], skewed_keys
    )
    add_gain_loss = partial(with_moves, price="price_usd")
    with_gain_loss = over_series(
        indexed, "crypto", ["timestamp"], 1, add_gain_loss, skewed_keys
    )
    price = col("price_usd")
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    weighted_inputs = with_gain_loss.withColumns(
        {
            **{
                name: when(col("position") == 0, price).otherwise(alpha * price)
                for name, alpha in alphas.items()
            },
            **{name: col(name) / RSI_SPAN for name in ("gain", "loss")},
        }
    )
    decays = {name: 1 - alpha for name, alpha in alphas.items()}
    decays.update(gain=1 - 1 / RSI_SPAN, loss=1 - 1 / RSI_SPAN)
    rsi = relative_strength_index(col("gain"), col("loss"))
    return with_linear_recurrences(
        weighted_inputs, "crypto", decays, skewed_keys
    ).select("crypto", "timestamp", *alphas, rsi.alias(f"smoothed_rsi_{RSI_SPAN}"))
