"""A table of typed candles, partitioned by asset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from wickline.functions.text import normalize_coin_name
from wickline.schemas import CANDLES, STRING
from wickline.sources.layers import Layer

_FOLDER_COL = "asset_folder"
_MAX_SLUG_LENGTH = 40
_STORAGE_SCHEMA = StructType(
    [StructField("asset_key", STRING), *CANDLES, StructField(_FOLDER_COL, STRING)]
)


def _asset_folder_name(asset_key: Column) -> Column:
    """Build a short ASCII folder name, since asset names may contain slashes or non-ASCII text."""
    slug = substring(regexp_replace(asset_key, "[^a-z0-9]+", "-"), 1, _MAX_SLUG_LENGTH)
    return concat_ws("-", slug, F.hex(xxhash64(asset_key)))


class AssetLake:
    """Candles keyed by `asset_key`, the lowercase asset name."""

    def __init__(self, spark: SparkSession, path: str):
        self._layer = Layer(spark, path, partition_by=[_FOLDER_COL])

    def replace(self, candles: DataFrame) -> None:
        keyed_df = candles.select(normalize_coin_name("crypto").alias("asset_key"), "*")
        with_folder_df = keyed_df.withColumn(
            _FOLDER_COL, _asset_folder_name(col("asset_key"))
        )
        rebalanced_df = with_folder_df.hint("rebalance", _FOLDER_COL)
        self._layer.replace(
            rebalanced_df.sortWithinPartitions(_FOLDER_COL, "open_time")
        )

    def read(self) -> DataFrame:
        """Read the candles of all assets."""
        return self._layer.read(_STORAGE_SCHEMA).drop(_FOLDER_COL)

    def read_asset(self, name: str) -> DataFrame:
        """Read one asset by case-insensitive name, scanning only its partition."""
        asset_key = normalize_coin_name(lit(name))
        asset_filter = (col(_FOLDER_COL) == _asset_folder_name(asset_key)) & (
            col("asset_key") == asset_key
        )
        return self._layer.read(_STORAGE_SCHEMA).filter(asset_filter).drop(_FOLDER_COL)
