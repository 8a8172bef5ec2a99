"""Queries that build or maintain the clean and feature layers and return the stored output."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline import schemas
from wickline.functions.times import timestamp_lit
from wickline.operators.cleaning import classify_merge_actions
from wickline.plans import cleaning, features, refresh, validation
from wickline.plans.incremental import LiveCandles, LiveFeatures, merge_load
from wickline.plans.layout import Lake
from wickline.queries.common import (
    AS_OF,
    create_empty_df,
    get_raw_candles_path,
    create_scratch_lake,
    table,
)
from wickline.sources.layers import Layer
from wickline.sources.tables import Tables

# Incremental queries treat rows loaded at or after this timestamp as the new load.
INCREMENTAL_LOAD_START = AS_OF - timedelta(days=7)


def _build_lake_with_clean_layer(spark: SparkSession, folder: str) -> Lake:
    lake = create_scratch_lake(spark)
    cleaning.build_clean_layer(spark, get_raw_candles_path(spark, folder), lake.clean)
    return lake


def _split_loads(
    spark: SparkSession, folder: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    raw_df = table(spark, folder, "raw_candles")
    is_new = col("loaded_at") >= timestamp_lit(cut)
    return raw_df.filter(~is_new), raw_df.filter(is_new)


def clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean layer: the latest version of each candle, typed, dropped if incomplete."""
    return cleaning.build_clean_layer(
        spark, get_raw_candles_path(spark, folder), create_scratch_lake(spark).clean
    )


def validate_clean_layer(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the results of the twenty clean layer checks, expecting every registered asset."""
    lake = _build_lake_with_clean_layer(spark, folder)
    expected_asset_count = table(spark, folder, "assets").count()
    return validation.validate_clean_layer(
        spark, lake.clean, expected_asset_count, as_of
    ).table(spark)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build momentum, volatility, RSI, volume, asset code and calendar features per candle."""
    lake = _build_lake_with_clean_layer(spark, folder)
    return features.build_feature_layer(spark, lake.clean, lake.features)


def gated_feature_publish(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish features if the raw data passes validation, and report the outcome and row counts."""
    expected_asset_count = table(spark, folder, "assets").count()
    lake = create_scratch_lake(spark)
    return features.publish_if_valid(
        spark, get_raw_candles_path(spark, folder), lake, expected_asset_count, as_of
    )


def daily_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily job on landed responses and return its features; empty if validation fails."""
    lake = create_scratch_lake(spark)
    validation_result = refresh.daily_refresh(Tables(spark, folder), lake, as_of)
    if not validation_result.passed:
        return create_empty_df(spark, schemas.FEATURES)
    return Layer(spark, lake.features).read()


def quarantine_bad_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candles that would be dropped by cleaning or fail validation, with the reasons."""
    lake = create_scratch_lake(spark)
    rejected_df = cleaning.quarantine_bad_candles(
        spark, get_raw_candles_path(spark, folder), lake.accepted, lake.quarantine
    )
    return rejected_df.select("crypto", "open_time", "row_id", "reasons")


def expire_old_candles(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply one-year retention to the clean layer and report rows removed and kept per asset."""
    return cleaning.expire_old_candles(
        spark, _build_lake_with_clean_layer(spark, folder).clean, as_of
    )


def upsert_clean_layer(
    spark: SparkSession, folder: str, cut: datetime = INCREMENTAL_LOAD_START
) -> DataFrame:
    """Upsert the new load into a layer of earlier loads and return each candle's merge action."""
    initial_load, new_load = _split_loads(spark, folder, cut)
    clean_layer = LiveCandles(spark, create_scratch_lake(spark).clean)
    clean_layer.merge(initial_load)
    before_df = clean_layer.read()
    clean_layer.merge(new_load)
    return classify_merge_actions(before_df, clean_layer.read(), new_load)


def incremental_feature_refresh(
    spark: SparkSession, folder: str, cut: datetime = INCREMENTAL_LOAD_START
) -> DataFrame:
    """Refresh incrementally and return features from each asset's earliest new candle onward."""
    initial_load, new_load = _split_loads(spark, folder, cut)
    lake = create_scratch_lake(spark)
    assets = table(spark, folder, "assets")
    merge_load(initial_load, assets, lake.clean, lake.features)
    merge_load(new_load, assets, lake.clean, lake.features)
    return LiveFeatures(spark, lake.features).since_restart(new_load)
