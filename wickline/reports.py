"""Small job reports (checks, folds, stages) whose row count does not depend on the data volume."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    rows = list(rows)
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def log_report(logger: logging.Logger, title: str, report: DataFrame) -> None:
    """Log one line per row of a fixed-length report."""
    for row in report.collect():
        logger.info(
            "%s: %s", title, " ".join(f"{k}={v}" for k, v in row.asDict().items())
        )
