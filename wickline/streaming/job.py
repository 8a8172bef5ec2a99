"""Shared logic for streaming jobs: reading landing files and resuming from a checkpoint.

Jobs never drop late rows, so none uses a watermark. History is kept in the stored tables
instead of in unbounded operator state, and applying a batch is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickline.sources.folders import Folder
from wickline.sources.tables import SCHEMAS


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing folder of Parquet files, or a single file, as a stream."""
    if Folder(spark, path).is_file():
        # The file source rejects a file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    # By default, Spark skips files that are over a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base streaming job; its tables and checkpoint share `folder` so they stay consistent."""

    source: str
    """The name of the landing table that the job reads."""
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch, which may be a replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll `landing_path` every `interval`; if unset, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = read_landing_stream(
            self.spark, landing_path, SCHEMAS[self.source], files_per_batch
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(
        self, landing_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all files that have landed since the last run and return the output table."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()
        return self.read()
