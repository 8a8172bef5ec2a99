"""Streaming jobs over raw candles: the clean layer, features, signals and load monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from wickline.models.store import SavedModel
from wickline.operators.features import compute_latest_indicators
from wickline.operators.joins import materialize_lookup
from wickline.operators.quality import add_up_load_quality, load_quality
from wickline.operators.signals import build_live_signals
from wickline.plans.incremental import LiveCandles, LiveFeatures, newest_days
from wickline.sources.keyed_layers import KeyedLayer
from wickline.sources.layers import Layer
from wickline.streaming.job import StreamJob
from wickline.workspace import checkpoint_df


class CleanCandleStream(StreamJob):
    """Maintains the clean layer; a later version of a candle updates or deletes an earlier one."""

    source = "raw_candles"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.candles = LiveCandles(spark, f"{folder}/clean")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.candles.merge(batch_df)

    def read(self) -> DataFrame:
        return self.candles.read()


class FeatureStream(CleanCandleStream):
    """Maintains the clean layer and features, recomputing only rows that a batch can affect."""

    def __init__(self, spark: SparkSession, folder: str, assets: DataFrame):
        super().__init__(spark, folder)
        self.features = LiveFeatures(spark, f"{folder}/features")
        self.assets = assets

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self.features.refresh(self.candles, batch_df, self.assets)

    def read(self) -> DataFrame:
        return self.features.read()


class SignalStream(CleanCandleStream):
    """Maintains the clean layer and scores the latest candle of each asset in a batch."""

    def __init__(self, spark: SparkSession, folder: str, model: SavedModel):
        super().__init__(spark, folder)
        self.signals = Layer(spark, f"{folder}/signals")
        self.model = model

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        batch_assets = materialize_lookup(batch_df.select("crypto").distinct())
        daily_counts = self.candles.daily_counts().join(
            batch_assets, "crypto", "left_semi"
        )
        history = self.candles.read_days(materialize_lookup(newest_days(daily_counts)))
        signals = build_live_signals(
            self.model.score(compute_latest_indicators(history))
        )
        if self.signals.is_published():
            signals = signals.unionByName(
                self.signals.read().join(batch_assets, "crypto", "left_anti")
            )
        self.signals.replace(signals)

    def read(self) -> DataFrame:
        return self.signals.read()


class LoadMonitorStream(StreamJob):
    """Counts incomplete, invalid and late rows per asset and load date."""

    source = "raw_candles"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        load_month = trunc("load_date", "month")
        self.report = KeyedLayer(
            spark, f"{folder}/loads", ["crypto", "load_date"], load_month
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = checkpoint_df(load_quality(batch_df))
        if self.report.is_published():
            existing_counts = self.report.read(self.report.periods_of(counts)).drop(
                "batch"
            )
            counts = counts.unionByName(
                existing_counts.join(counts, self.report.key, "left_semi")
            )
        # A replay would double-count, but the merge keeps existing totals with the same batch ID.
        totals = add_up_load_quality(counts).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        self.report.merge(totals, ["batch"])

    def read(self) -> DataFrame:
        return self.report.read().drop("batch")
