"""Top-N selection and row numbering without shuffling a whole table or large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wickline.workspace import checkpoint_df

PARTITION_ID_COL = "_slice"
_MONOTONIC_ID_COL = "_serial"
# `monotonically_increasing_id` stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col`.

    Spark plans this as a group limit on both sides of the shuffle: each input partition sends at
    most `n` rows per group, so the size of the largest group does not matter.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n)


def keep_last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Keep the last `n` rows of each group. `order` must be unique within a group."""
    return top_n_per_group(df, keys, [desc(name) for name in order], n, "_age").drop(
        "_age"
    )


def top_n_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows overall, with a 1-based rank computed after the limit."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Split into sorted range partitions of similar size, identified by `PARTITION_ID_COL`.

    Range boundaries are sampled, so the result is checkpointed to keep them the same on every read.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return checkpoint_df(
        sorted_df.withColumns(
            {PARTITION_ID_COL: spark_partition_id(), _MONOTONIC_ID_COL: row_offset}
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based index by `order`, which must be unique, and also return the row count.

    The index is the row's offset within its partition plus the sizes of all preceding partitions.
    """
    partitioned_df = range_partition(df, order)
    partition_sizes = dict(partitioned_df.groupBy(PARTITION_ID_COL).count().collect())
    ordered_sizes = (
        partition_sizes.get(pid, 0)
        for pid in range(max(partition_sizes, default=-1) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    offsets_array = expr(
        "array({})".format(", ".join(f"{offset}L" for offset in offsets))
    )
    indexed_df = partitioned_df.withColumn(
        index_col, get(offsets_array, col(PARTITION_ID_COL)) + col(_MONOTONIC_ID_COL)
    )
    return indexed_df.drop(PARTITION_ID_COL, _MONOTONIC_ID_COL), offsets[-1]
