"""Shared loaders and helpers for the queries."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.models.boosting import Boosting, TooFewRowsError
from wickline.operators.cleaning import clean_candles
from wickline.operators.features import (
    INDICATOR_INPUTS,
    feature_table,
    build_indicator_table,
)
from wickline.plans.layout import Lake
from wickline.plans.training import fit_and_save
from wickline.sources.layers import Layer
from wickline.sources.tables import Tables
from wickline.workspace import create_scratch_folder, materialize_to_parquet

log = logging.getLogger(__name__)

# Default reference timestamp that queries treat as the current time.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

Query = Callable[..., DataFrame]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Tables(spark, folder).read(name)


def get_raw_candles_path(spark: SparkSession, folder: str) -> str:
    return Tables(spark, folder).path("raw_candles")


def candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean candles without materializing them, for queries that scan them once."""
    return clean_candles(table(spark, folder, "raw_candles"))


def load_close_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the clean candles' indicator inputs to Parquet, in place of a clean layer."""
    return materialize_to_parquet(candles(spark, folder).select(*INDICATOR_INPUTS))


def load_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features without asset codes, avoiding the extra pass needed to rank assets."""
    return build_indicator_table(load_close_prices(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    return feature_table(load_close_prices(spark, folder))


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake.under(create_scratch_folder(spark))


def build_lake_with_features(spark: SparkSession, folder: str) -> Lake:
    lake = create_scratch_lake(spark)
    Layer(spark, lake.features).replace(features(spark, folder))
    return lake


def build_lake_with_model(spark: SparkSession, folder: str, settings: Boosting) -> Lake:
    lake = build_lake_with_features(spark, folder)
    fit_and_save(spark, lake.features, lake.models, AS_OF.date(), settings)
    return lake


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def empty_if_untrainable(schema: StructType | str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame when there are too few rows to train on."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except TooFewRowsError as exc:
                log.warning("%s", exc)
                return create_empty_df(spark, schema)

        return wrapper

    return decorator
