"""Merge-on-read tables that support small upserts and deletes without a full rewrite.

Base rows are stored in a plain Parquet folder, partitioned by `period`. Each change set is a
separate folder under `_changes` and may include tombstones; the latest row per key takes
precedence. External tools see the table as of its last compaction (`fold`), which merges the
change sets into the base files.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.types import StructType

from wickline.functions.times import utc_date
from wickline.operators.joins import broadcast_if_small, never_broadcast
from wickline.operators.ordering import keep_last_per_group
from wickline.sources.folders import Folder
from wickline.sources.layers import Layer, NoDataError
from wickline.sources.publishing import commit_staged_folders, publishing
from wickline.workspace import checkpoint_df

PERIOD_COL = "period"
DELETED_COL = "_deleted"
_CHANGES_DIR = "_changes"
_KEY_FILE = "_key"
# A recomputed double this close to the stored value differs only due to summation order.
_RELATIVE_TOLERANCE = 1e-11

KeyFilter = Callable[[DataFrame], DataFrame]


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month, the usual partition period."""
    return trunc(utc_date(col(timestamp_col)), "month")


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current rows of a table stored as either a `KeyedLayer` or a `Layer`."""
    keyed_layer = KeyedLayer.open(spark, path)
    return keyed_layer.read() if keyed_layer else Layer(spark, path).read(schema)


class KeyedLayer:
    """A table with one row per `key`, partitioned by `period`, a date derived from the key."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], period: Column
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self._period = period
        self._changes = self.folder.child(_CHANGES_DIR)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedLayer | None":
        """Open the keyed layer at `path` for reading and compaction; return None if absent."""
        layer = cls(spark, path, (), col(PERIOD_COL))
        if not layer.is_published():
            return None
        layer.key = layer.folder.read_text(_KEY_FILE).split(",")
        return layer

    def is_published(self) -> bool:
        commit_staged_folders(self.folder)
        commit_staged_folders(self._changes)
        return self._changes.exists()

    def periods_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct periods in `df`; these are calendar dates, so the set is small."""
        return {row[0] for row in df.select(self._period).distinct().collect()}

    def read(
        self,
        periods: Collection[date] | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a snapshot of `periods` (all by default). Later changes do not affect the result.

        `key_filter` selects rows by key before the shuffle that merges them with the change sets.
        """
        return (
            self._versions(periods, key_filter)
            .filter(~col(DELETED_COL))
            .drop(DELETED_COL, PERIOD_COL)
        )

    def merge(
        self,
        df: DataFrame,
        order: Sequence[str],
        delete_condition: Column | None = None,
    ) -> None:
        """Upsert each row whose key is new or that is later by `order` than the stored version.

        A row matching `delete_condition` is written as a tombstone, which deletes its key and
        prevents older versions from being reinserted.
        """
        flagged_df = df.withColumn(
            DELETED_COL, lit(False) if delete_condition is None else delete_condition
        )
        incoming_df = checkpoint_df(keep_last_per_group(flagged_df, self.key, order))
        if self.is_published():
            incoming_keys = broadcast_if_small(incoming_df.select(*self.key))
            existing_df = self._versions(self.periods_of(incoming_df)).join(
                incoming_keys, self.key, "left_semi"
            )
            stored_order_df = existing_df.select(
                *self.key, struct(*order).alias("_stored")
            )
            is_newer = col("_stored").isNull() | (struct(*order) > col("_stored"))
            incoming_df = incoming_df.join(
                never_broadcast(stored_order_df), self.key, "left"
            ).filter(is_newer)
        self._add(incoming_df.drop("_stored"))

    def update(self, old_df: DataFrame | None, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df`, if any, with `new_df`, writing only the differences."""
        new_df = new_df.withColumn(DELETED_COL, lit(False))
        if old_df is not None:
            old_values_df = old_df.select(*self.key, struct("*").alias("_old"))
            is_unchanged = reduce(
                and_,
                (_is_unchanged(name, data_type) for name, data_type in old_df.dtypes),
            )
            diff_df = new_df.join(old_values_df, self.key, "full").filter(
                col(DELETED_COL).isNull() | ~is_unchanged
            )
            new_df = diff_df.select(*new_df.columns).fillna(True, DELETED_COL)
        self._add(new_df)

    def fold(self, retention_filter: Column | None = None) -> None:
        """Compact the change sets into the base files, keeping rows matching `retention_filter`."""
        versions_df = self._versions(None)
        self._rewrite(
            versions_df
            if retention_filter is None
            else versions_df.filter(retention_filter)
        )

    def _versions(
        self, periods: Collection[date] | None, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        if not self.is_published():
            raise NoDataError(f"Nothing was published in {self.folder.path}")
        period_filter = lit(True) if periods is None else col(PERIOD_COL).isin(*periods)
        # List each path: Spark would treat scans of the parent folder at different times as equal.
        change_paths = (
            f"{self._changes.path}/change={n}"
            for n in range(self._changes.count_entries())
        )
        changes_df = self.spark.read.option("basePath", self._changes.path).parquet(
            *change_paths
        )
        changes_df = changes_df.filter(period_filter)
        base_schema = changes_df.drop("change", DELETED_COL).schema
        base_df = self.spark.read.schema(base_schema).parquet(self.folder.path)
        if key_filter:
            changes_df = key_filter(changes_df)
            base_df = key_filter(base_df)
        latest_changes_df = keep_last_per_group(changes_df, self.key, ["change"]).drop(
            "change"
        )
        unchanged_df = base_df.filter(period_filter).join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        return latest_changes_df.unionByName(
            unchanged_df.withColumn(DELETED_COL, lit(False))
        )

    def _add(self, versions_df: DataFrame) -> None:
        with_period_df = versions_df.withColumn(PERIOD_COL, self._period)
        if not self.is_published():
            if self.folder.holds_file(".parquet"):
                raise ValueError(
                    f"{self.folder.path} is replaced as a whole and takes no changes"
                )
            self._rewrite(with_period_df)
        elif not (
            changes_df := checkpoint_df(with_period_df.hint("rebalance"))
        ).isEmpty():
            with publishing(
                self._changes, f"change={self._changes.count_entries()}"
            ) as staging_dir:
                changes_df.write.parquet(staging_dir.path)

    def _rewrite(self, versions_df: DataFrame) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        active_df = (
            versions_df.filter(~col(DELETED_COL))
            .drop(DELETED_COL)
            .hint("rebalance", PERIOD_COL)
        )
        with publishing(self.folder) as staging_dir:
            sorted_df = active_df.sortWithinPartitions(PERIOD_COL, *self.key)
            sorted_df.write.partitionBy(PERIOD_COL).parquet(staging_dir.path)
            versions_df.filter(DELETED_COL).write.parquet(
                f"{staging_dir.path}/{_CHANGES_DIR}/change=0"
            )
            staging_dir.child(_KEY_FILE).write_bytes(",".join(self.key).encode())


def _is_unchanged(name: str, data_type: str) -> Column:
    new, old = col(name), col("_old")[name]
    if data_type != "double":
        return new.eqNullSafe(old)
    return new.eqNullSafe(old) | (
        F.abs(new - old) < _RELATIVE_TOLERANCE * F.abs(new)
    ).eqNullSafe(True)
