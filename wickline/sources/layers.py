"""Tables stored as plain Parquet folders that external tools can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.sources.folders import Folder
from wickline.sources.publishing import commit_staged_folders, publishing


class NoDataError(FileNotFoundError):
    """Raised when a required folder is missing or has no data files."""


class Layer:
    """A table that is replaced as a whole."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = partition_by

    def is_published(self) -> bool:
        commit_staged_folders(self.folder)
        return self.folder.child("_SUCCESS").exists() or self.folder.holds_file(
            ".parquet"
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. The result is valid until the layer is next overwritten.

        Columns are matched by name. Without `schema`, all stored columns are read.
        """
        if not self.is_published():
            raise NoDataError(f"No Parquet files in {self.folder.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            self.folder.path, pathGlobFilter="*.parquet", mergeSchema=True
        )

    def replace(self, rows: DataFrame, subfolder: str = "") -> DataFrame:
        """Overwrite the table, or only its `subfolder`, with `rows` and read them back."""
        with publishing(self.folder, subfolder) as staging_dir:
            rows.write.partitionBy(*self._partition_by).parquet(staging_dir.path)
        return self.spark.read.schema(rows.schema).parquet(
            self.folder.child(subfolder).path
        )
