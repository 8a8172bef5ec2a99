"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded blocks of rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.texts import run_start_mask
from wickline.workspace import distribute_library

BLOCK_BYTES = 1 << 21
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 23

Columns = Mapping[str, np.ndarray | pa.Array | list]


def configure_executors(spark: SparkSession) -> None:
    """Make this library importable on the executors and cap the Arrow batch size for long texts.

    Does not override a batch size or library archive that the session already provides.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    distribute_library(spark)


def blocks(column: pa.Array, block_size: int) -> Iterator[slice]:
    """Split a text or list column into row slices of about `block_size` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(column).fill_null(0).to_numpy(), dtype=np.int64)
    block_bounds = [
        *np.flatnonzero(run_start_mask(end_offsets // block_size)).tolist(),
        len(column),
    ]
    return (slice(start, stop) for start, stop in pairwise(block_bounds))


def make_block_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    block_size: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls `func` per block, sized by its first argument."""
    configure_executors(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*(column[block] for column in columns)), arrow_schema
            ).to_struct_array()
            for block in blocks(columns[0], block_size)
        ]
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(arrow_schema))
        )

    # Mark as nondeterministic, or Spark would inline the UDF into filters and evaluate it twice.
    return arrow_udf(evaluate, spark_schema).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and cast its output columns to `schema`."""
    configure_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    block_size: int = BLOCK_BYTES,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to blocks sized by column `by`; each call may return any number of rows."""

    def process_partition(batches):
        for batch in batches:
            for block in blocks(batch[by], block_size):
                yield func(batch[block])

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_blocks`, but each block holds complete, contiguous groups of the integer `key`.

    The caller must limit the group size. Unlike `applyInArrow`, which calls Python once per group,
    this scales to millions of small groups.
    """

    def process_partition(batches):
        pending = []
        for batch in batches:
            for block in blocks(batch["text"], block_size):
                buffered = pa.concat_batches([*pending, batch[block]])
                keys = buffered[key].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                pending = [buffered[last_group_start:]]
                if last_group_start:
                    yield func(buffered[:last_group_start])
        yield from map(func, pending)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, arrow_type):
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    arrays = [to_arrow_array(columns[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
