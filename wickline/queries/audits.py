"""Queries that profile data volume, data quality and request demand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import profiling, quality, registry
from wickline.queries.common import (
    AS_OF,
    candles,
    load_indicators,
    get_raw_candles_path,
    table,
)
from wickline.sources.raw_folder import read_as_declared
from wickline.workspace import checkpoint_df


def raw_layer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw layer's row count, distinct candles and time range, per asset and in total."""
    return profiling.summarize_raw_layer(table(spark, folder, "raw_candles"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in the raw layer per asset and column."""
    return profiling.null_profile(table(spark, folder, "raw_candles"))


def placeholder_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count placeholder strings in the raw layer per asset."""
    return profiling.placeholder_counts(table(spark, folder, "raw_candles"))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the raw files' declared schema and which string columns hold numeric values."""
    return profiling.schema_profile(
        read_as_declared(spark, get_raw_candles_path(spark, folder))
    )


def approx_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost estimate of duplication in the raw layer per month."""
    return profiling.estimate_duplicates(table(spark, folder, "raw_candles"))


def candle_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles with conflicting versions, with their first and final close prices."""
    return profiling.candle_revisions(table(spark, folder, "raw_candles"))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each asset's hourly history, which make row-based windows span more time."""
    return profiling.coverage_gaps(table(spark, folder, "raw_candles"))


def refetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the exchange requests needed to backfill the coverage gaps."""
    return profiling.refetch_requests(
        coverage_gaps(spark, folder), table(spark, folder, "assets")
    )


def asset_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rank-based and registry codes for the assets that have clean candles."""
    return registry.compare_codes(
        candles(spark, folder), table(spark, folder, "assets")
    )


def first_candles_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the ten oldest clean candles for each asset."""
    return profiling.preview_candles(checkpoint_df(candles(spark, folder)))


def asset_quality_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the value and freshness checks separately for each asset."""
    return quality.asset_quality_report(candles(spark, folder), as_of)


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which coins are registered, have data or have been requested."""
    table_names = ("assets", "raw_candles", "signal_requests")
    return registry.registry_coverage(
        *(table(spark, folder, name) for name in table_names)
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of each feature, to detect drift and set risk thresholds."""
    return profiling.estimate_feature_quantiles(load_indicators(spark, folder))
