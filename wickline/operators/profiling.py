"""Profiling of the raw and feature layers: row counts, nulls, duplicates, gaps and distributions."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    floor,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lag,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from wickline import schemas
from wickline.functions.numbers import is_finite, parse_decimal
from wickline.functions.times import to_epoch_hour, from_epoch_hour, utc_month
from wickline.operators.cleaning import (
    ARRIVAL_ORDER,
    coerce_numeric,
    is_complete,
    get_latest_versions,
)
from wickline.operators.ordering import top_n_per_group
from wickline.operators.series import (
    SeriesSpec,
    find_skewed_keys,
    over_series,
    with_position,
)
from wickline.workspace import checkpoint_df

# Strings that upstream sources use for missing values.
NULL_PLACEHOLDERS = ("-", "null", "NULL", "None", "", " ")

# Maximum number of hourly candles the exchange returns per response.
PAGE_HOURS = 1000
PREVIEW_ROWS = 10
PROFILED_FEATURES = tuple(
    f.name for f in schemas.FEATURES if f.dataType == schemas.DOUBLE
)
FEATURE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
_SKETCH_BITS = 14


def append_total_row(
    per_asset_df: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Append a total row to per-asset statistics, aggregating each column with `agg_funcs`."""
    # A rollup of empty input returns no rows, so add an all-null row to guarantee a total.
    null_row_df = per_asset_df.sparkSession.range(1, numPartitions=1).select()
    is_total = grouping("crypto") == 1
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return (
        per_asset_df.unionByName(null_row_df, allowMissingColumns=True)
        .rollup("crypto")
        .agg(when(is_total, "total").otherwise("asset").alias("scope"), *agg_exprs)
        .filter((col("scope") == "total") | col("crypto").isNotNull())
        .fillna("", "crypto")
        .select("scope", *per_asset_df.columns)
    )


def summarize_time_ranges(candles: DataFrame) -> DataFrame:
    """Return the row count and the first and last open time, per asset and in total."""
    per_asset_df = candles.groupBy("crypto").agg(
        count("*").alias("row_count"),
        F.min("open_time").alias("first_time"),
        F.max("open_time").alias("last_time"),
    )
    agg_funcs = {"row_count": F.sum, "first_time": F.min, "last_time": F.max}
    return append_total_row(per_asset_df, agg_funcs).fillna(0)


def summarize_raw_layer(raw_df: DataFrame) -> DataFrame:
    """Return row and distinct candle counts, time range and last load time, per asset and in total."""
    per_asset_df = (
        raw_df.groupBy(*schemas.CANDLE_KEY)
        .agg(count("*").alias("versions"), F.max("loaded_at").alias("loaded_at"))
        .groupBy("crypto")
        .agg(
            F.sum("versions").alias("row_count"),
            count("*").alias("candle_count"),
            F.min("open_time").alias("first_time"),
            F.max("open_time").alias("last_time"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    agg_funcs = {
        "row_count": F.sum,
        "candle_count": F.sum,
        "first_time": F.min,
        "last_time": F.max,
        "last_loaded_at": F.max,
    }
    return append_total_row(per_asset_df, agg_funcs).fillna(0)


def preview_candles(candles: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return each asset's oldest `n` candles and its row count. Expects stored or checkpointed input."""
    counts_df = candles.groupBy("crypto").agg(count("*").alias("asset_rows"))
    return top_n_per_group(candles, ["crypto"], ["open_time"], n, "position").join(
        counts_df, "crypto"
    )


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    return (
        value.isNull() | isnan(value)
        if field.dataType == schemas.DOUBLE
        else value.isNull()
    )


def null_profile(
    raw_df: DataFrame, columns: Sequence[str] = schemas.CANDLE_COLUMNS
) -> DataFrame:
    """Count nulls and NaNs per asset and column. Placeholder strings are not counted as null."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(_is_missing(raw_df.schema[name])).alias("null_count"),
        )
        for name in columns
    )
    counts_df = raw_df.groupBy("crypto").agg(array(*column_stats).alias("counts"))
    null_pct = bround(100 * col("null_count") / col("row_count"), 2)
    return counts_df.select("crypto", inline("counts")).withColumn("null_pct", null_pct)


def placeholder_counts(
    raw_df: DataFrame, tokens: Sequence[str] = NULL_PLACEHOLDERS
) -> DataFrame:
    """Count exact matches of each of `tokens` across all string columns, per asset."""
    string_cols = [
        col(field.name) for field in raw_df.schema if field.dataType == schemas.STRING
    ]
    has_token = reduce(or_, (column.isin(*tokens) for column in string_cols))
    values_df = raw_df.filter(has_token).select(
        "crypto", explode(array(*string_cols)).alias("token")
    )
    matches_df = values_df.filter(col("token").isin(*tokens))
    return matches_df.groupBy("crypto", "token").agg(count("*").alias("cell_count"))


def schema_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report each column's type, non-null count and, for strings, how many values parse as numbers."""

    def profile_column(position: int, field: StructField) -> Column:
        is_string = field.dataType == schemas.STRING
        is_numeric = is_finite(parse_decimal(col(field.name)))
        numeric_count = count_if(is_numeric) if is_string else lit(None)
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count_if(~_is_missing(field)).alias("non_null_count"),
            lit(is_string).alias("is_text"),
            numeric_count.cast("bigint").alias("numeric_count"),
        )

    column_stats = array(
        *(
            profile_column(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )
    return (
        df.groupBy(*by)
        .agg(column_stats.alias("columns"))
        .select(*by, inline("columns"))
    )


def candle_revisions(raw_df: DataFrame) -> DataFrame:
    """Find candles whose numeric values differ between loads.

    `lost` is true if the latest version is incomplete but an earlier one was complete.
    """
    version = struct(*ARRIVAL_ORDER, "close_price", is_complete().alias("complete"))
    variants_df = (
        coerce_numeric(raw_df)
        .groupBy(*schemas.CANDLE_KEY, *schemas.CANDLE_NUMERIC_COLUMNS)
        .agg(
            count("*").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
    )
    per_candle_df = variants_df.groupBy(*schemas.CANDLE_KEY).agg(
        F.sum("versions").alias("versions"),
        count("*").alias("variants"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        bool_or("last.complete").alias("ever_complete"),
    )
    return per_candle_df.filter(col("variants") > 1).select(
        *schemas.CANDLE_KEY,
        "versions",
        "variants",
        col("first.loaded_at").alias("first_loaded_at"),
        col("last.loaded_at").alias("last_loaded_at"),
        col("first.close_price").alias("first_close"),
        col("last.close_price").alias("last_close"),
        (col("ever_complete") & ~col("last.complete")).alias("lost"),
    )


def coverage_gaps(raw_df: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no clean candle within each asset's history.

    `dropped_hours` counts hours that were ingested but removed by cleaning; the rest of the gap
    was never ingested.
    """
    hourly_df = checkpoint_df(
        get_latest_versions(coerce_numeric(raw_df))
        .groupBy("crypto", to_epoch_hour(col("open_time")).alias("hour"))
        .agg(bool_or(is_complete()).alias("covered"))
    )
    skewed_keys = find_skewed_keys(hourly_df, "crypto")
    covered_df = with_position(hourly_df, "crypto", ["hour"], skewed_keys).filter(
        "covered"
    )

    def add_gap_sizes(df: DataFrame, spec: SeriesSpec) -> DataFrame:
        def gap_size(column: str) -> Column:
            return col(column) - lag(column).over(spec.window) - 1

        return df.withColumns(
            {"missing_hours": gap_size("hour"), "dropped_hours": gap_size("position")}
        )

    gaps_df = over_series(covered_df, "crypto", ["hour"], 1, add_gap_sizes, skewed_keys)
    return gaps_df.filter(col("missing_hours") > 0).select(
        "crypto",
        from_epoch_hour(col("hour") - col("missing_hours")).alias("gap_start"),
        from_epoch_hour(col("hour") - 1).alias("gap_end"),
        "missing_hours",
        "dropped_hours",
    )


def refetch_requests(
    gaps: DataFrame, assets: DataFrame, page_hours: int = PAGE_HOURS
) -> DataFrame:
    """Build exchange requests of at most one page to backfill registered assets' `coverage_gaps`.

    Time is bucketed into fixed pages. Gaps within one page share a request and a longer gap spans
    several, so the requests are independent and can be sent in parallel.
    """
    gap_start = to_epoch_hour(col("gap_start"))
    gap_end = to_epoch_hour(col("gap_end"))
    page = col("page")
    start = greatest(gap_start, page * page_hours)
    end = least(gap_end, (page + 1) * page_hours - 1)
    pages = sequence(floor(gap_start / page_hours), floor(gap_end / page_hours))
    return (
        gaps.join(assets.select("crypto", "exchange_symbol"), "crypto")
        .withColumn("page", explode(pages))
        .groupBy("crypto", "exchange_symbol", "page")
        .agg(
            from_epoch_hour(F.min(start)).alias("first_hour"),
            from_epoch_hour(F.max(end)).alias("last_hour"),
            F.sum(end - start + 1).alias("missing_hours"),
        )
        .drop("page")
    )


def approx_quantile_aggregates(
    column: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return named approximate quantile aggregates that share one mergeable sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def estimate_feature_quantiles(
    features: DataFrame, columns: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute approximate quantiles of each feature per month, across all assets."""
    feature_stats = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            *approx_quantile_aggregates(name, FEATURE_QUANTILES),
        )
        for name in columns
    )
    return (
        features.groupBy(utc_month(col("timestamp")).alias("month_start"))
        .agg(array(*feature_stats).alias("summaries"))
        .select("month_start", inline("summaries"))
        .filter(col("value_count") > 0)
        .select("feature", "month_start", "value_count", *FEATURE_QUANTILES)
    )


def estimate_duplicates(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct assets, distinct candles and duplicate rows, per month and overall.

    Only HyperLogLog sketches are shuffled, not the rows themselves.
    """
    monthly_df = raw_df.groupBy(utc_month(col("open_time")).alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("crypto"), _SKETCH_BITS).alias("assets"),
        hll_sketch_agg(xxhash64(*schemas.CANDLE_KEY), _SKETCH_BITS).alias("candles"),
    )
    total_df = monthly_df.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("assets").alias("assets"),
        hll_union_agg("candles").alias("candles"),
    )
    approx_candles = least(hll_sketch_estimate("candles"), col("row_count"))
    return monthly_df.unionByName(total_df, allowMissingColumns=True).select(
        coalesce(date_format("month", "yyyy-MM"), lit("total")).alias("period"),
        "row_count",
        hll_sketch_estimate("assets").alias("approx_assets"),
        approx_candles.alias("approx_candles"),
        (col("row_count") - approx_candles).alias("approx_repeats"),
    )
