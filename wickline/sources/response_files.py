"""Reader for HTTP responses that a downloader saved as plain files, one body per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from wickline.sources.responses import HTTP_OK


def read_response_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read `.json` files as a table of landed responses with the given schema.

    A body does not identify its request, so the partition folder must: `symbol=ABCUSD/1.json` for
    exchange pages, and likewise `aggregator_id=` or `feed_id=`. Each file is treated as a
    successful response fetched at its modification time, and its ID is a hash of its path.
    """
    id_field, partition_field = schema.fields[:2]
    read_schema = StructType().add("body", "string").add(partition_field)
    files_df = spark.read.schema(read_schema).text(
        folder, wholetext=True, pathGlobFilter="*.json"
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias(id_field.name),
        partition_field.name,
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        "body",
    )
