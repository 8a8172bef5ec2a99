"""Build the per-candle feature table for the price model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, when

from wickline import schemas
from wickline.functions.numbers import finite_or_null
from wickline.functions.times import calendar_features, timestamp_lit
from wickline.operators.cleaning import select_existing_columns
from wickline.operators.indicators import (
    CHANGE_SPANS,
    HOURS_PER_DAY,
    HOURS_PER_MONTH,
    to_price_series,
    with_core_indicators,
    with_short_indicators,
)
from wickline.operators.ordering import top_n_per_group, keep_last_per_group
from wickline.operators.registry import (
    filter_asset,
    build_rank_codes,
    with_asset_codes,
    with_frozen_codes,
)
from wickline.operators.rolling import stddev_from_moments, with_moments
from wickline.operators.series import SeriesSpec, over_series
from wickline.workspace import checkpoint_df

# Number of preceding candles of the same asset that a feature row depends on.
LOOKBACK_ROWS = HOURS_PER_MONTH - 1
INDICATOR_INPUTS = ("crypto", "open_time", "close_price", "volume", "market_cap")

_FEATURE_RENAMES = {
    "volatility": "volatility_30d",
    "rsi": "rsi_14",
    "turnover": "volume_24h",
}


def build_indicator_table(
    candles: DataFrame, skewed_keys: Sequence | None = None
) -> DataFrame:
    """Compute all features except the asset code for each stored or checkpointed clean candle."""

    def add_indicators(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return with_core_indicators(df, series, "price_usd", "volume", CHANGE_SPANS)

    prices = to_price_series(candles, "market_cap", "volume")
    indicators = over_series(
        prices, "crypto", ["timestamp"], LOOKBACK_ROWS, add_indicators, skewed_keys
    )
    return _to_feature_schema(indicators)


def _to_feature_schema(indicators: DataFrame) -> DataFrame:
    with_calendar = indicators.withColumns(calendar_features(col("timestamp")))
    return select_existing_columns(
        with_calendar.withColumnsRenamed(_FEATURE_RENAMES), schemas.FEATURES.names
    )


def feature_table(candles: DataFrame) -> DataFrame:
    """Build all features, encoding each asset by the rank of its name in `candles`."""
    encoded = with_asset_codes(
        build_indicator_table(candles), build_rank_codes(candles)
    )
    return encoded.select(*schemas.FEATURES.names)


def build_asset_features(candles: DataFrame, asset_name: str | None) -> DataFrame:
    """Build the `feature_table` rows for one asset.

    Only that asset's candles are checkpointed; the others are used only to derive asset codes.
    """
    asset_candles = checkpoint_df(
        filter_asset(candles, asset_name).select(*INDICATOR_INPUTS)
    )
    return with_asset_codes(
        build_indicator_table(asset_candles), build_rank_codes(candles)
    ).select(*schemas.FEATURES.names)


def compute_daily_changes(
    candles: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Return price, market cap and `change_24h_pct` in (`after`, `until`], as in `feature_table`.

    Checkpoints only the candles in that range and each asset's 24 preceding ones, however old.
    """
    open_time = col("open_time")
    history = candles.filter(open_time <= timestamp_lit(until)).select(
        *INDICATOR_INPUTS
    )
    # Each in-range candle gets its own group; an asset's earlier candles share the null group.
    grouped = history.withColumn(
        "_group", when(open_time > timestamp_lit(after), open_time)
    )
    required_candles = checkpoint_df(
        keep_last_per_group(
            grouped, ["crypto", "_group"], ["open_time"], HOURS_PER_DAY
        ).drop("_group")
    )
    in_range = build_indicator_table(required_candles).filter(
        col("timestamp") > timestamp_lit(after)
    )
    return in_range.select(
        *schemas.FEATURE_KEY, "price_usd", "market_cap", "change_24h_pct"
    )


def build_frozen_feature_table(candles: DataFrame, assets: DataFrame) -> DataFrame:
    """Build all features using registry codes, so adding an asset does not affect the others."""
    return with_frozen_codes(build_indicator_table(candles), assets).select(
        *schemas.FEATURES.names
    )


def compute_latest_indicators(candles: DataFrame) -> DataFrame:
    """Compute each asset's latest `build_indicator_table` row from only the candles it needs.

    Volatility is computed once over a month of candles; the other windows process only a week.
    """
    series = SeriesSpec(("crypto",), ("timestamp",))
    full_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = to_price_series(candles, "market_cap", "volume")
    last_month = top_n_per_group(
        prices, series.keys, [desc("timestamp")], HOURS_PER_MONTH, "_age"
    )
    with_stats = with_moments(last_month, "_month", col("price_usd"), full_window)
    last_week = with_stats.filter(col("_age") <= max(CHANGE_SPANS.values()) + 1)
    indicators = with_short_indicators(
        last_week, series, "price_usd", "volume", CHANGE_SPANS
    )
    latest = indicators.filter(col("_age") == 1)
    return _to_feature_schema(
        latest.withColumn("volatility", stddev_from_moments(col("_month")))
    )


def compute_latest_features(candles: DataFrame) -> DataFrame:
    """Compute the latest `feature_table` row for each asset."""
    encoded = with_asset_codes(
        compute_latest_indicators(candles), build_rank_codes(candles)
    )
    return encoded.select(*schemas.FEATURES.names)


def sanitize_inputs(
    df: DataFrame, input_cols: Sequence[str] = schemas.MODEL_INPUTS
) -> DataFrame:
    """Cast model inputs to double, filling missing columns and null or non-finite values with 0."""
    existing_cols, zero = df.columns, lit(0.0)
    return df.withColumns(
        {
            name: (
                coalesce(finite_or_null(col(name).cast("double")), zero)
                if name in existing_cols
                else zero
            )
            for name in input_cols
        }
    )


def serving_inputs(features: DataFrame, assets: DataFrame) -> DataFrame:
    """Prepare features for scoring: frozen asset codes, no null inputs, columns in model order."""
    sanitized = sanitize_inputs(with_frozen_codes(features, assets))
    return sanitized.select(*schemas.FEATURE_KEY, *schemas.MODEL_INPUTS)
