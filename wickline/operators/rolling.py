"""Rolling statistics whose per-row cost is independent of the window size.

Spark re-aggregates a sliding frame for every row, which is 720 updates per row for a month of
hourly data. This module splits each series into blocks of the window size. Any window is then a
suffix of one block plus a prefix of the next, and both are running aggregates. Values are never
subtracted, so an outlier leaves no rounding error once it is outside the window.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wickline.functions.numbers import integer_divide
from wickline.operators.series import ROW_NUMBER_COL, SeriesSpec, over_series

_BLOCK_COL = "_block"
_OFFSET_COL = "_offset"
# Lower bound on recurrence weights within a block, well above double-precision underflow.
_MIN_WEIGHT = 1e-150


def with_moments(
    df: DataFrame, output_col: str, value: Column, frame: WindowSpec
) -> DataFrame:
    """Add a struct with the count, mean and sum of squared deviations of a frame's non-null values."""
    agg_funcs = {
        "_count": F.count,
        "_mean": avg,
        "_variance": var_pop,
        "_greatest": F.max,
    }
    count, mean, variance, max_value = map(col, agg_funcs)
    # Averaging identical values can introduce rounding error, so use the value itself.
    exact_mean = when(variance == 0, max_value).otherwise(mean)
    moments = struct(
        count.alias("count"),
        exact_mean.alias("mean"),
        (count * variance).alias("squares"),
    )
    stats_df = df.withColumns(
        {name: agg_func(value).over(frame) for name, agg_func in agg_funcs.items()}
    )
    return stats_df.withColumn(output_col, moments).drop(*agg_funcs)


def stddev_from_moments(moments: Column) -> Column:
    """Compute the sample standard deviation from a moments struct; null for a single value."""
    return sqrt(try_divide(moments["squares"], moments["count"] - 1))


def pooled_mean(recent: Column, older: Column) -> Column:
    """Compute the combined mean of two moments structs; `older` may be null or empty."""
    adjustment = (
        (older["mean"] - recent["mean"])
        * older["count"]
        / (recent["count"] + older["count"])
    )
    return recent["mean"] + coalesce(adjustment, lit(0.0))


def pooled_deviation(recent: Column, older: Column) -> Column:
    """Compute the combined sample standard deviation of two moments structs.

    The result is null for a single value and exactly 0 for identical values.
    """
    count = recent["count"] + coalesce(older["count"], lit(0))
    delta = older["mean"] - recent["mean"]
    added_squares = (
        older["squares"] + delta * delta * recent["count"] * older["count"] / count
    )
    return sqrt(
        try_divide(recent["squares"] + coalesce(added_squares, lit(0.0)), count - 1)
    )


def with_rolling_statistic(
    df: DataFrame,
    output_col: str,
    statistic: Callable[[Column, Column], Column],
    input_col: str,
    spec: SeriesSpec,
    window_size: int,
) -> DataFrame:
    """Add `output_col`: a pooled `statistic` over the last `window_size` values of `input_col`.

    `input_col` must not contain nulls. `df` must include `spec.numbering`, which the caller can add
    in the same pass as its other window functions.
    """
    row_index = col(ROW_NUMBER_COL) - 1
    blocked_df = df.withColumns(
        {
            _BLOCK_COL: integer_divide(row_index, window_size),
            _OFFSET_COL: row_index % window_size,
        }
    )
    block_window = Window.partitionBy(*spec.keys, _BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_df = with_moments(
        blocked_df, "_tail", col(input_col), block_window.orderBy(desc(_OFFSET_COL))
    )
    moments_df = with_moments(
        suffix_df, "_head", col(input_col), block_window.orderBy(_OFFSET_COL)
    )
    # Equivalent to the series order, but expressed so that Spark reuses the previous sort.
    series_window = SeriesSpec(spec.keys, (_BLOCK_COL, _OFFSET_COL)).window
    older = when(
        col(_OFFSET_COL) < window_size - 1,
        lag("_tail", window_size - 1).over(series_window),
    )
    return (
        moments_df.withColumn("_tail", older)
        .withColumn(output_col, statistic(col("_head"), col("_tail")))
        .drop(_BLOCK_COL, _OFFSET_COL, "_head", "_tail")
    )


def with_linear_recurrences(
    df: DataFrame, key: str, decays: Mapping[str, float], skewed_keys: Sequence
) -> DataFrame:
    """Replace each column x named in `decays` with y, where y[i] = decay * y[i - 1] + x[i].

    `df` must include each row's `position` in its series. Within a block the recurrence is a running
    weighted sum. Each block's carry-in is the same recurrence over the totals of preceding blocks,
    truncated where their weight underflows in double precision.
    """
    block_size = max(1, int(math.log(_MIN_WEIGHT, min(decays.values()))))
    lookback_blocks = (
        math.ceil(math.log(sys.float_info.min, max(decays.values())) / block_size) + 1
    )
    position = col("position")
    weights = {
        name: F.pow(decay, block_size - 1 - position % block_size)
        for name, decay in decays.items()
    }
    blocked_df = df.withColumn(_BLOCK_COL, integer_divide(position, block_size))

    def add_carry_in(totals_df: DataFrame, spec: SeriesSpec) -> DataFrame:
        preceding_frame = spec.window.rowsBetween(-lookback_blocks, -1)
        return totals_df.withColumns(
            {
                f"_inherited_{name}": _decayed_sum(
                    collect_list(name).over(preceding_frame), decay**block_size
                )
                for name, decay in decays.items()
            }
        )

    weighted_sums = {name: F.sum(col(name) * weights[name]) for name in decays}
    totals_df = blocked_df.groupBy(key, _BLOCK_COL).agg(
        *(weighted_sums[name].alias(name) for name in decays)
    )
    carry_in_df = over_series(
        totals_df, key, [_BLOCK_COL], lookback_blocks, add_carry_in, skewed_keys
    ).drop(*decays)

    block_frame = SeriesSpec((key, _BLOCK_COL), ("position",)).so_far
    result_df = blocked_df.join(carry_in_df, [key, _BLOCK_COL]).withColumns(
        {
            name: weighted_sums[name].over(block_frame) / weights[name]
            + col(f"_inherited_{name}") * F.pow(decay, position % block_size + 1)
            for name, decay in decays.items()
        }
    )
    return result_df.select(*df.columns)


def _decayed_sum(values: Column, decay: float) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc * decay + x)
