"""Cast and deduplicate raw candle versions into one typed candle per asset and hour."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wickline.functions.numbers import finite_or_null, parse_decimal
from wickline.functions.times import (
    LOOKBACK_DAYS,
    from_epoch_millis,
    in_lookback,
    timestamp_lit,
    lookback_start,
    parse_utc,
)
from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import keep_last_per_group
from wickline.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    CANDLE_NUMERIC_COLUMNS,
    TIMESTAMP,
)

ARRIVAL_ORDER = ("loaded_at", "row_id")
REQUIRED_NUMERIC_COLUMNS = ("open_price", "close_price", "volume")


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that are missing."""
    return df.select(*(name for name in columns if name in df.columns))


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = CANDLE_NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as finite numbers, or null if invalid. Missing columns are skipped."""
    existing_cols = [name for name in df.columns if name in columns]
    # Use two projections so each string is parsed once, not once per reference in `finite_or_null`.
    parsed = df.withColumns({name: parse_decimal(col(name)) for name in existing_cols})
    return parsed.withColumns(
        {name: finite_or_null(col(name)) for name in existing_cols}
    )


def cast_raw_candles(raw: DataFrame) -> DataFrame:
    """Cast raw candles to the clean layer's types without dropping any rows."""
    if raw.schema["open_time"].dataType != TIMESTAMP:
        raw = raw.withColumn("open_time", parse_utc(col("open_time").cast("string")))
    return coerce_numeric(raw).withColumns(
        {
            "close_time": from_epoch_millis(col("close_time").try_cast("bigint")),
            "market_cap": finite_or_null(col("market_cap")),
        }
    )


def is_complete() -> Column:
    """Return a predicate that is true when all numeric columns the indicators need are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_NUMERIC_COLUMNS))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each candle by arrival order, even if it is incomplete."""
    return keep_last_per_group(versions, CANDLE_KEY, ARRIVAL_ORDER)


def filter_complete_candles(versions: DataFrame) -> DataFrame:
    """Keep the complete rows of typed `get_latest_versions` output and drop the arrival columns."""
    return versions.filter(is_complete()).select(*CANDLE_COLUMNS)


def clean_candles(raw: DataFrame) -> DataFrame:
    """Return one typed row per candle whose latest version is complete.

    Deduplication runs before validation, so if a source retracts a price the candle is removed
    instead of falling back to an older version.
    """
    return filter_complete_candles(get_latest_versions(cast_raw_candles(raw)))


def classify_merge_actions(
    before: DataFrame, after: DataFrame, batch: DataFrame
) -> DataFrame:
    """Label each candle with the result of merging `batch`: `insert`, `update`, `delete` or `keep`."""
    join_keys = list(CANDLE_KEY)
    existing_keys = before.select(*join_keys, lit(True).alias("_before"))
    batch_keys = batch.select(*join_keys).distinct().withColumn("_loaded", lit(True))
    joined = (
        after.withColumn("_after", lit(True))
        .join(never_broadcast(batch_keys), join_keys, "left")
        .join(existing_keys, join_keys, "full")
    )
    action = (
        when(col("_before").isNull(), "insert")
        .when(col("_after").isNull(), "delete")
        .when(col("_loaded"), "update")
        .otherwise("keep")
    )
    return joined.select(*CANDLE_COLUMNS, action.alias("action"))


def summarize_retention(
    candles: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each asset's candles before, after and within the lookback window."""
    open_time = col("open_time")
    retained_time = when(in_lookback(open_time, as_of, days), open_time)
    return candles.groupBy("crypto").agg(
        count_if(open_time < timestamp_lit(lookback_start(as_of, days))).alias(
            "expired_rows"
        ),
        count_if(open_time > timestamp_lit(as_of)).alias("future_rows"),
        count(retained_time).alias("kept_rows"),
        F.min(retained_time).alias("first_kept"),
        F.max(retained_time).alias("last_kept"),
    )
