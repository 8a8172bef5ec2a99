"""Column expressions for trading signals: direction, confidence, risk level and trend line."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    lit,
    nanvl,
    size,
    transform,
    try_divide,
    when,
)

NO_DATA = "no_data"
UNKNOWN_RISK = "unknown"

# Volatility thresholds, in dollars, above which risk is medium or high.
MEDIUM_RISK_THRESHOLD = 2.0
HIGH_RISK_THRESHOLD = 5.0
# Predicted percent change at which confidence reaches 1.
FULL_CONFIDENCE_CHANGE_PCT = 10.0
SIGNAL_DECIMALS = 4

TREND_POINTS = 7
TREND_DECIMALS = 2
NEUTRAL_TREND = 50.0


def direction(variation: Column) -> Column:
    """Return `up` for a positive change, `down` for zero or negative, and `no_data` for null."""
    return when(variation > 0, "up").when(variation <= 0, "down").otherwise(NO_DATA)


def confidence(
    variation: Column, full_move: float = FULL_CONFIDENCE_CHANGE_PCT
) -> Column:
    """Scale the absolute predicted change to [0, 1]. This is a heuristic, not a probability."""
    return least(F.abs(coalesce(variation, lit(0.0))) / full_move, lit(1.0))


def risk_level(
    volatility: Column,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Classify risk as `high`, `medium` or `low`; a series too short for a volatility is `low`."""
    filled_volatility = nanvl(volatility, lit(0.0))
    return (
        when(filled_volatility > high, "high")
        .when(filled_volatility > medium, "medium")
        .otherwise("low")
    )


def scale_to_percent(values: Column) -> Column:
    """Min-max scale an array to [0, 100]. A constant array becomes all zeros."""
    min_value = array_min(values)
    max_value = array_max(values)
    return transform(
        values,
        lambda value: coalesce(
            try_divide(100 * (value - min_value), max_value - min_value), lit(0.0)
        ),
    )


def pad_left(values: Column, length: int) -> Column:
    """Left-pad an array to `length` elements by repeating its first element."""
    return concat(array_repeat(get(values, 0), length - size(values)), values)


def trend_line(prices: Column, points: int = TREND_POINTS) -> Column:
    """Return chart values for the latest prices, oldest first, or a flat line if there are none."""
    scaled = transform(
        scale_to_percent(prices), lambda value: F.round(value, TREND_DECIMALS)
    )
    flat_line = array_repeat(lit(NEUTRAL_TREND), points)
    return when(size(prices) > 0, pad_left(scaled, points)).otherwise(flat_line)
