"""Build the time-ordered training set and its cross-validation and holdout splits.

Splits are by row index, so rows from the same hour may fall on both sides of a boundary.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from wickline.functions.numbers import integer_divide
from wickline.functions.times import utc_date
from wickline.operators.ordering import number_rows
from wickline.operators.profiling import append_total_row
from wickline.schemas import MODEL_INPUTS, TARGET
from wickline.workspace import checkpoint_df

NUM_FOLDS = 5
HOLDOUT_TRAIN_PERCENT = 80
TIME_ORDER = ("timestamp", "crypto")


@dataclass(frozen=True)
class Split:
    """A split that trains on the first `train_rows` rows and tests on the next `test_rows`."""

    name: str
    train_rows: int
    test_rows: int

    def train(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("row_index") < self.train_rows)

    def test(self, rows: DataFrame) -> DataFrame:
        last_index = self.train_rows + self.test_rows - 1
        return rows.filter(col("row_index").between(self.train_rows, last_index))

    def role(self, include_test: bool = False) -> Column:
        """Return true for training rows, false for test rows if `include_test`, otherwise null."""
        index = col("row_index")
        stop = self.train_rows + (self.test_rows if include_test else 0)
        return when(index < stop, index < self.train_rows)


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed complete feature rows, with a time-ordered `row_index`, and their count."""

    rows: DataFrame
    size: int

    @property
    def folds(self) -> list[Split]:
        """Expanding-window folds with equal trailing test blocks; none if a block would be empty."""
        test_size = self.size // (NUM_FOLDS + 1)
        test_starts = range(
            self.size - NUM_FOLDS * test_size, self.size, test_size or 1
        )
        return [
            Split(f"fold_{fold_no}", start, test_size)
            for fold_no, start in enumerate(test_starts, 1)
        ]

    @property
    def holdout(self) -> Split:
        train_rows = _holdout_train_size(self.size)
        return Split("holdout", train_rows, self.size - train_rows)

    def with_membership(self) -> DataFrame:
        """Return the rows with the `in_holdout` flag and `test_fold` assignment added."""
        index = col("row_index")
        return self.rows.withColumns(
            {
                "in_holdout": index >= self.holdout.train_rows,
                "test_fold": assign_test_fold(index, lit(self.size).cast("bigint")),
            }
        )


def _holdout_train_size(size: int) -> int:
    return size * HOLDOUT_TRAIN_PERCENT // 100


def assign_test_fold(position: Column, length: Column) -> Column:
    """Return the test fold for a zero-based row position, or null for training-only rows."""
    test_size = integer_divide(length, NUM_FOLDS + 1)
    offset = position - (length - NUM_FOLDS * test_size)
    return when(offset >= 0, integer_divide(offset, test_size) + 1).cast("int")


def get_model_inputs(features: DataFrame) -> list[str]:
    """Return the model input columns present in `features`, in `MODEL_INPUTS` order."""
    return [name for name in MODEL_INPUTS if name in features.columns]


def is_usable(features: DataFrame) -> Column:
    """Return a predicate that is true for the rows `filter_usable_rows` keeps."""
    missing_checks = (
        isnull(name) | isnan(name) for name in [TARGET, *get_model_inputs(features)]
    )
    return ~reduce(or_, missing_checks)


def filter_usable_rows(features: DataFrame) -> DataFrame:
    """Drop rows missing the target or any input, which always includes an asset's first week."""
    if TARGET not in features.columns:
        raise ValueError(f"The features lack the target column {TARGET}")
    return features.dropna(subset=[TARGET, *get_model_inputs(features)])


def build_training_set(features: DataFrame) -> TrainingSet:
    """Index the usable rows of all assets in one global order, by timestamp and then asset name.

    Sorting scans its input twice, so `features` should be stored or checkpointed.
    """
    return TrainingSet(
        *number_rows(filter_usable_rows(features), TIME_ORDER, "row_index")
    )


def build_projected_training_set(features: DataFrame, *columns: str) -> TrainingSet:
    """Build the training set with only its keys and `columns`, scanning `features` once."""
    projected_df = checkpoint_df(
        filter_usable_rows(features).select(*TIME_ORDER, *columns)
    )
    return TrainingSet(*number_rows(projected_df, TIME_ORDER, "row_index"))


def find_holdout_start(features: DataFrame) -> Column:
    """Return the first holdout row's timestamp as a literal, or null if no rows are usable.

    Daily row counts locate the boundary day, so only that day's rows are sorted. The collected
    counts are bounded by the number of calendar days.
    `features` is scanned twice and should be stored or checkpointed.
    """
    day = unix_date(utc_date(col("timestamp")))
    daily_counts = (
        filter_usable_rows(features)
        .groupBy(day.alias("day"))
        .count()
        .orderBy("day")
        .collect()
    )
    offset = _holdout_train_size(sum(row_count for _, row_count in daily_counts))
    start_micros = None
    for epoch_day, row_count in daily_counts:
        if offset < row_count and epoch_day is not None:
            indexed_df = build_projected_training_set(
                features.filter(day == epoch_day)
            ).rows
            holdout_df = indexed_df.filter(col("row_index") >= offset)
            start_micros = holdout_df.agg(unix_micros(F.min("timestamp"))).first()[0]
            break
        offset -= row_count
    return timestamp_micros(lit(start_micros).cast("bigint"))


def describe_splits(training_set: TrainingSet) -> DataFrame:
    """Report row counts, time bounds and unseen test assets for each fold and the holdout."""
    # Pre-aggregate: an asset's rows with the same membership are on the same side of every split.
    segments_df = (
        training_set.with_membership()
        .filter(lit(bool(training_set.folds)))
        .groupBy("crypto", "test_fold", "in_holdout")
        .agg(
            F.min("row_index").alias("row_index"),
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
        )
    )
    split_structs = (
        struct(
            lit(split.name).alias("split"),
            lit(split.train_rows).cast("bigint").alias("train_rows"),
            lit(split.test_rows).cast("bigint").alias("test_rows"),
        )
        for split in [*training_set.folds, training_set.holdout]
    )
    is_train = col("row_index") < col("train_rows")
    is_test = ~is_train & (col("row_index") < col("train_rows") + col("test_rows"))
    bounds = {
        "train_start": (F.min, when(is_train, col("start"))),
        "train_end": (F.max, when(is_train, col("end"))),
        "test_start": (F.min, when(is_test, col("start"))),
        "test_end": (F.max, when(is_test, col("end"))),
    }
    is_unseen = col("train_start").isNull() & col("test_start").isNotNull()
    return (
        segments_df.select("*", inline(array(*split_structs)))
        .groupBy("split", "train_rows", "test_rows", "crypto")
        .agg(
            *(
                agg_fn(time_col).alias(name)
                for name, (agg_fn, time_col) in bounds.items()
            )
        )
        .groupBy("split", "train_rows", "test_rows")
        .agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()),
            count_if(is_unseen).alias("unseen_assets"),
        )
    )


def target_summary(features: DataFrame) -> DataFrame:
    """Report kept and dropped training rows and target statistics, per asset and in total."""
    target_df = features.select(
        "crypto", when(is_usable(features), col(TARGET)).alias("price")
    )
    per_asset_df = target_df.groupBy("crypto").agg(
        count("price").alias("kept_rows"),
        (count("*") - count("price")).alias("dropped_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
    )
    total_aggs = {
        "kept_rows": F.sum,
        "dropped_rows": F.sum,
        "min_price": F.min,
        "max_price": F.max,
        "price_sum": F.sum,
    }
    summary_df = append_total_row(per_asset_df, total_aggs).fillna(
        0, ["kept_rows", "dropped_rows"]
    )
    mean_price = try_divide("price_sum", "kept_rows")
    return summary_df.withColumn("mean_price", mean_price).drop("price_sum")
