"""Skew-aware window operations over ordered series.

A window partitioned by asset sends each asset to one task. That is the cheapest plan for most
series but a bottleneck for a skewed one, so these operators first count rows per key. Non-skewed
series use a plain window. Skewed series are range-partitioned and split into chunks, and each
chunk receives the context it needs from preceding rows. Both paths give the same results,
regardless of how a series is distributed over time.

Counting takes an extra pass over the input, so use a stored or checkpointed DataFrame, or pass
`skewed_keys` and `total_rows` from `profile_key_skew` on a cheaper one with the same keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from wickline.functions.numbers import integer_divide
from wickline.operators.ordering import PARTITION_ID_COL, number_rows, range_partition

CHUNK_ROWS_KEY = "spark.wickline.chunkRows"
DEFAULT_CHUNK_ROWS = 25_000
_MAX_SKEWED_KEYS_PER_TASK = 4
_CHUNKS_PER_TASK = 10

ROW_NUMBER_COL = "_row_number"
_CHUNK_COL = "_chunk"
_INDEX_COL = "_index"
_IS_OVERLAP_COL = "_borrowed"


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys and sort columns of a series. `order` must be unique within each series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative frame from the first row to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def numbering(self) -> dict[str, Column]:
        """A `withColumns` mapping that adds the 1-based `ROW_NUMBER_COL`."""
        return {ROW_NUMBER_COL: row_number().over(self.window)}

    def last(self, n: int) -> WindowSpec:
        """Return the trailing frame of `n` rows, including the current row."""
        return self.window.rowsBetween(1 - n, Window.currentRow)


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the configured chunk size, the row count above which a series may be split."""
    return int(spark.conf.get(CHUNK_ROWS_KEY, str(DEFAULT_CHUNK_ROWS)))


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the keys of series large enough to cause straggler tasks.

    A key is skewed if its row count exceeds both the chunk size and a quarter of the average rows
    per shuffle partition, so there are fewer than four per partition. All other series can use a
    plain window.
    """
    return profile_key_skew(df, key)[0]


def profile_key_skew(df: DataFrame, key: str) -> tuple[list, int]:
    """Return the skewed keys and the total row count, which is 0 if all rows fit in one chunk."""
    spark = df.sparkSession
    max_keys = _MAX_SKEWED_KEYS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = df.rollup(key).agg(
        grouping(key).alias("_total"), count("*").alias("_length")
    )
    candidates_df = counts_df.filter(col("_length") > get_chunk_rows(spark))
    top_counts = candidates_df.orderBy(desc("_total"), desc("_length"), key).take(
        max_keys + 1
    )
    total_rows = top_counts[0]["_length"] if top_counts else 0
    return [
        row[key] for row in top_counts[1:] if row["_length"] * max_keys > total_rows
    ], total_rows


def _repartition_for_windows(df: DataFrame, total_rows: int, *keys: str) -> DataFrame:
    """Repartition large inputs by `keys`, scaling the partition count with the estimated row count.

    Spark would size partitions by compressed bytes, but each window function widens the rows, and
    every sort between two windows buffers them all again.
    """
    spark = df.sparkSession
    num_partitions = total_rows // (_CHUNKS_PER_TASK * get_chunk_rows(spark))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df
    )


def _split_by_skew(
    df: DataFrame, key: str, skewed_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-skewed and skewed rows. Null is treated as a regular key."""
    is_skewed = col(key).isin([k for k in skewed_keys if k is not None])
    is_null = col(key).isNull()
    if None in skewed_keys:
        return df.filter(~is_skewed & ~is_null), df.filter(is_skewed | is_null)
    return df.filter(~is_skewed | is_null), df.filter(is_skewed)


def over_series(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    skewed_keys: Sequence | None = None,
    total_rows: int = 0,
) -> DataFrame:
    """Apply `transform` to each series. The columns it adds may look back at most `lookback` rows.

    Each chunk of a skewed series includes the preceding `lookback` rows as overlap, which is
    dropped afterwards.
    """
    skewed_keys, total_rows = (
        profile_key_skew(df, key) if skewed_keys is None else (skewed_keys, total_rows)
    )
    if not skewed_keys:
        return transform(
            _repartition_for_windows(df, total_rows, key),
            SeriesSpec((key,), tuple(order)),
        )

    non_skewed_df, skewed_df = _split_by_skew(df, key, skewed_keys)
    indexed_df, _ = number_rows(skewed_df, [key, *order], _INDEX_COL)
    chunk_rows = get_chunk_rows(df.sparkSession)
    primary_chunk = integer_divide(col(_INDEX_COL), chunk_rows)
    last_overlap_chunk = integer_divide(col(_INDEX_COL) + lookback, chunk_rows)
    chunked_df = (
        indexed_df.withColumn(
            _CHUNK_COL, explode(sequence(primary_chunk, last_overlap_chunk))
        )
        .withColumn(_IS_OVERLAP_COL, col(_CHUNK_COL) > primary_chunk)
        .drop(_INDEX_COL)
    )
    single_chunk_df = non_skewed_df.withColumns(
        {_CHUNK_COL: lit(0), _IS_OVERLAP_COL: lit(False)}
    )
    partitioned_df = _repartition_for_windows(
        single_chunk_df.unionByName(chunked_df), total_rows, key, _CHUNK_COL
    )
    result_df = transform(partitioned_df, SeriesSpec((key, _CHUNK_COL), tuple(order)))
    return result_df.filter(~col(_IS_OVERLAP_COL)).drop(_CHUNK_COL, _IS_OVERLAP_COL)


def with_position(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    skewed_keys: Sequence | None = None,
    total_rows: int = 0,
) -> DataFrame:
    """Add each row's zero-based `position` in its series, and the series' `length`."""
    skewed_keys, total_rows = (
        profile_key_skew(df, key) if skewed_keys is None else (skewed_keys, total_rows)
    )
    spec = SeriesSpec((key,), tuple(order))
    unbounded_frame = spec.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "position": count("*").over(spec.so_far) - 1,
        "length": count("*").over(unbounded_frame),
    }
    if not skewed_keys:
        return _repartition_for_windows(df, total_rows, key).withColumns(position_cols)

    non_skewed_df, skewed_df = _split_by_skew(df, key, skewed_keys)
    indexed_df, _ = number_rows(skewed_df, [key, *order], _INDEX_COL)
    offsets_df = indexed_df.groupBy(col(key).alias("_key")).agg(
        F.min(_INDEX_COL).alias("_start"), count("*").alias("length")
    )
    # Safe to broadcast: one row per skewed key, and only a few of those per shuffle partition.
    joined_df = indexed_df.join(broadcast(offsets_df), col(key).eqNullSafe(col("_key")))
    position = (col(_INDEX_COL) - col("_start")).alias("position")
    windowed_df = _repartition_for_windows(non_skewed_df, total_rows, key).withColumns(
        position_cols
    )
    return windowed_df.union(joined_df.select(*df.columns, position, "length"))


def forward_fill(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    column: str,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Fill nulls in `column` with the last non-null value in the series, with unbounded lookback.

    Each partition of a skewed series is seeded with the last non-null value of earlier partitions.
    """
    skewed_keys = find_skewed_keys(df, key) if skewed_keys is None else skewed_keys
    last_non_null = F.last(column, ignorenulls=True)
    series_frame = SeriesSpec((key,), tuple(order)).so_far
    if not skewed_keys:
        return df.withColumn(column, last_non_null.over(series_frame))

    non_skewed_df, skewed_df = _split_by_skew(df, key, skewed_keys)
    partitioned_df = range_partition(skewed_df, [key, *order])
    non_null_sort_key = when(col(column).isNotNull(), struct(*order))
    last_values_df = partitioned_df.groupBy(key, PARTITION_ID_COL).agg(
        max_by(column, non_null_sort_key).alias(column)
    )
    preceding_frame = SeriesSpec((key,), (PARTITION_ID_COL,)).window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds_df = last_values_df.withColumn(column, last_non_null.over(preceding_frame))

    seeded_df = partitioned_df.withColumn("_own", lit(True)).unionByName(
        seeds_df.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    partition_frame = SeriesSpec((key, PARTITION_ID_COL), ("_own", *order)).so_far
    filled_df = seeded_df.withColumn(
        column, last_non_null.over(partition_frame)
    ).filter("_own")
    return non_skewed_df.withColumn(column, last_non_null.over(series_frame)).union(
        filled_df.select(*df.columns)
    )
