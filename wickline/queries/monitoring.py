"""Queries that monitor the stored predictions of earlier model versions."""

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.operators import metrics
from wickline.plans import serving
from wickline.queries.common import create_scratch_lake, table
from wickline.sources.exports import PredictionExports


def _load_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "past_predictions")


def _export_predictions(spark: SparkSession, folder: str) -> PredictionExports:
    return serving.export_past_predictions(
        _load_predictions(spark, folder), create_scratch_lake(spark).exports
    )


def export_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all predictions and their errors to CSV, then read them back."""
    exports = _export_predictions(spark, folder)
    return exports.read().select(
        "prediction_id", "model_date", *schemas.EVALUATION_EXPORT.names
    )


def export_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each model version's error metrics from its CSV export."""
    exports = _export_predictions(spark, folder)
    return serving.compute_export_metrics(exports)


def metrics_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for each model version, per asset and overall."""
    return metrics.metrics_by_asset(
        metrics.filter_evaluable_predictions(_load_predictions(spark, folder)),
        ["model_date"],
    )


def fold_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model version's metrics on five consecutive time folds, plus their mean."""
    return metrics.fold_metric_summary(_load_predictions(spark, folder))


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model version with its predecessor on the candles both scored."""
    return metrics.compare_model_versions(_load_predictions(spark, folder))


def direction_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model version's directional accuracy for the next hour."""
    return metrics.direction_hit_rate(_load_predictions(spark, folder))


def daily_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model version's daily error metrics, including the largest error."""
    return metrics.daily_error_trend(_load_predictions(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the error per model version and asset."""
    return metrics.estimate_error_quantiles(_load_predictions(spark, folder))
