"""Readers for the landed tables that jobs use as input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.sources.folders import Folder
from wickline.sources.response_files import read_response_files

SCHEMAS = {
    "assets": schemas.ASSETS,
    "raw_candles": schemas.RAW_CANDLES,
    "candle_pages": schemas.CANDLE_PAGES,
    "cap_responses": schemas.CAP_RESPONSES,
    "market_snapshots": schemas.MARKET_SNAPSHOTS,
    "trades": schemas.TRADES,
    "past_predictions": schemas.PAST_PREDICTIONS,
    "signal_requests": schemas.SIGNAL_REQUESTS,
    "board_searches": schemas.BOARD_SEARCHES,
}


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or folder per table, named `<table>.parquet`.

    A response table may instead be a `<table>` folder of JSON files; see `read_response_files`.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        schema = SCHEMAS[name]
        json_path = f"{self.folder}/{name}"
        is_response_table = "body" in schema.names
        if is_response_table and Folder(self.spark, json_path).holds_file(".json"):
            return read_response_files(self.spark, json_path, schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return repartition_responses(df) if is_response_table else df


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition responses to the default parallelism if the scan has fewer partitions.

    JSON compresses so well that a file too small to split can take minutes to parse. A scan
    that already has enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= parallelism:
        return responses
    return responses.repartition(parallelism, responses.columns[0])
