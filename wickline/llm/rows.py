"""Helpers for attaching results to document rows, regardless of their ids or other columns."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import top_n_per_group

ROW_KEY_TYPE = "struct<id: long, digest: long>"


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build a join key from the id and a content hash, so null and duplicate ids are safe."""
    return struct(id_col, xxhash64(*(content_cols or ["text"]))).cast(ROW_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda inside `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def in_slice(slice_col: Column, slice_id: int) -> Column:
    """Test whether `slice_col` equals `slice_id`, for queries that run once per slice.

    Unlike a numeric literal, an array literal is not inlined in Spark's generated code, so the code
    is compiled once and reused for every slice.
    """
    return array_contains(lit([slice_id]), slice_col)


def with_result_columns(
    df: DataFrame,
    result: Column,
    build_columns: Callable[[Column], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Evaluate `result` once per row and add `build_columns(result)`, or by default its fields."""
    temp_col = unique_column_name(df, "_result")
    result_df = df.withColumn(temp_col, result)
    if build_columns:
        new_columns = dict(build_columns(col(temp_col)))
    else:
        new_columns = {
            field: col(temp_col)[field]
            for field in result_df.schema[temp_col].dataType.names
        }
    return result_df.withColumns(new_columns).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    apply_entry: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join `df` to `lookup_df`, whose `key` column must be unique, and call `apply_entry`.

    `apply_entry` receives the joined DataFrame and the matching lookup row as a struct column,
    which is null for unmatched rows.
    """
    key_col = unique_column_name(df, "_key")
    entry_col = unique_column_name(df, "_entry")
    entries_df = never_broadcast(lookup_df.select(struct("*").alias(entry_col)))
    joined_df = df.withColumn(key_col, key).join(
        entries_df, col(key_col) == col(entry_col)["key"], "left"
    )
    return apply_entry(joined_df, col(entry_col)).drop(key_col, entry_col)


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `aggregates_df`, which is grouped by the integer `key`, tolerating key skew.

    Spark splits a skewed key across tasks only if both sides are shuffled for the join itself.
    Reusing the aggregate's partitioning would pin each key to one task, so its key is recomputed to
    force a new shuffle.
    """
    rekeyed_df = aggregates_df.withColumn(key, col(key).bitwiseXOR(0))
    return df.join(rekeyed_df.hint("shuffle_hash"), key, how)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    per_label: bool = False,
) -> DataFrame:
    """Sample up to `max_rows` (doc_id, text, label) rows, in total or per label (0 and 1).

    Rows are sampled by id hash. Null ids and ids with conflicting labels are excluded, and ids that
    appear more than once in `docs` are deduplicated.
    """
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    consistent_df = (
        labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    strata = (
        [consistent_df.filter("label = 0"), consistent_df.filter("label = 1")]
        if per_label
        else [consistent_df]
    )
    samples = (
        stratum.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
        for stratum in strata
    )
    sampled_labels_df = reduce(DataFrame.union, samples)
    sample_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return top_n_per_group(sample_df, ["doc_id"], [xxhash64("text")], 1, "copy").drop(
        "copy"
    )
