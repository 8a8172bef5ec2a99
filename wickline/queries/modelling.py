"""Queries that prepare model input, and those that fit and evaluate models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.models import forecasting, per_asset, validation
from wickline.models.boosting import (
    CAUTIOUS,
    IMPORTANCE_SCHEMA,
    STANDARD,
    Boosting,
    fit,
)
from wickline.operators import features as feature_operators
from wickline.operators import metrics, splits
from wickline.plans import backfill, refresh, serving, training
from wickline.queries.common import (
    AS_OF,
    empty_if_untrainable,
    features,
    load_indicators,
    build_lake_with_features,
    build_lake_with_model,
    create_empty_df,
    create_scratch_lake,
    table,
)
from wickline.sources.exports import PredictionExports
from wickline.sources.tables import Tables
from wickline.workspace import checkpoint_df, materialize_to_parquet

# The last two weekly run dates before `AS_OF`; the second is repeated as a rerun.
WEEKLY_RUN_DATES = (date(2025, 12, 22), date(2025, 12, 29), date(2025, 12, 29))

_WEEKLY_EXPORT_SCHEMA = (
    "crypto string, timestamp timestamp, model_date date, "
    "actual double, predicted double, error double"
)


def _load_training_set(spark: SparkSession, folder: str) -> splits.TrainingSet:
    return validation.fitting_set(checkpoint_df(features(spark, folder)))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete feature rows in global time order, with holdout and fold membership."""
    return splits.build_training_set(
        checkpoint_df(features(spark, folder))
    ).with_membership()


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sizes and time ranges of the five expanding-window folds and the holdout."""
    return splits.describe_splits(
        splits.build_projected_training_set(load_indicators(spark, folder))
    )


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows dropped for warm-up or missing features, and the target's range."""
    return splits.target_summary(load_indicators(spark, folder))


def serving_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all feature rows, sanitized for scoring."""
    return feature_operators.serving_inputs(
        load_indicators(spark, folder), table(spark, folder, "assets")
    )


def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the previous close as a baseline prediction on the holdout set."""
    return metrics.persistence_baseline(load_indicators(spark, folder))


def per_asset_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model per asset and evaluate it on that asset's holdout set."""
    return per_asset.evaluate_per_asset_holdout(features(spark, folder))


@empty_if_untrainable(training.TRAINING_SCHEMA)
def train_price_model(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Run the training job and report on the five folds, their mean and the final fit."""
    lake = build_lake_with_features(spark, folder)
    model_data = training.ModelData(spark, lake.features)
    return training.train_price_model(model_data, lake.models, AS_OF.date(), settings)


@empty_if_untrainable(training.RETRAINING_SCHEMA)
def retrain_calibrated_model(
    spark: SparkSession, folder: str, settings: Boosting = CAUTIOUS
) -> DataFrame:
    """Run the retraining job and report early stopping per fold and the fit at the chosen size."""
    lake = build_lake_with_features(spark, folder)
    model_data = training.ModelData(spark, lake.features)
    return training.retrain_calibrated_model(
        model_data, lake.models, AS_OF.date(), settings
    )


@empty_if_untrainable(training.EVALUATION_SCHEMA)
def evaluate_model(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Evaluate a saved model and report in-sample, per-asset, holdout and fold metrics."""
    lake = build_lake_with_features(spark, folder)
    model_data = training.ModelData(spark, lake.features)
    training.fit_for_evaluation(model_data, lake.models, AS_OF.date(), settings)
    return training.evaluate_model(model_data, lake.models, lake.exports)


@empty_if_untrainable(schemas.EVALUATION_EXPORT)
def score_history(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Return a saved model's predictions for every row it was trained on."""
    lake = build_lake_with_model(spark, folder, settings)
    return serving.publish_predictions(
        spark, lake.features, lake.models, lake.predictions
    )


@empty_if_untrainable(IMPORTANCE_SCHEMA)
def feature_importance(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Rank features by their importance in a model trained on all usable rows."""
    training_df = materialize_to_parquet(
        splits.filter_usable_rows(features(spark, folder))
    )
    return fit(training_df, training_df.count(), settings).importances(spark)


@empty_if_untrainable(validation.WALK_FORWARD_SCHEMA)
def walk_forward_predictions(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Return historical predictions, each from a model trained only on earlier rows."""
    return validation.walk_forward_predictions(
        _load_training_set(spark, folder), settings
    )


@empty_if_untrainable(validation.CURVE_SCHEMA)
def early_stopping_curve(
    spark: SparkSession, folder: str, settings: Boosting = CAUTIOUS
) -> DataFrame:
    """Return train and test error per boosting round on the last fold, up to early stopping."""
    return validation.early_stopping_curve(_load_training_set(spark, folder), settings)


@empty_if_untrainable(forecasting.FORECAST_SCHEMA)
def next_day_forecast(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Return out-of-sample 24-hour-ahead forecasts for the holdout period."""
    return forecasting.forecast_holdout(
        materialize_to_parquet(features(spark, folder)), settings=settings
    )


def model_version_store(
    spark: SparkSession, folder: str, settings: Boosting = STANDARD
) -> DataFrame:
    """Backfill a new model store for `WEEKLY_RUN_DATES` and report which versions are usable."""
    lake = build_lake_with_features(spark, folder)
    return backfill.backfill_model_versions(
        spark, lake.features, lake.models, WEEKLY_RUN_DATES, settings
    )


@empty_if_untrainable(_WEEKLY_EXPORT_SCHEMA)
def weekly_retrain(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: Boosting = CAUTIOUS,
) -> DataFrame:
    """Return the predictions the weekly job exports; empty if its refresh fails validation."""
    lake = create_scratch_lake(spark)
    refresh.weekly_retrain(Tables(spark, folder), lake, as_of, settings)
    columns = create_empty_df(spark, _WEEKLY_EXPORT_SCHEMA).columns
    return PredictionExports(spark, lake.exports).read().select(*columns)


def full_rebuild(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    settings: tuple[Boosting, Boosting] = (STANDARD, CAUTIOUS),
) -> DataFrame:
    """Run a full build from scratch and return the status of each of its seven stages."""
    return refresh.full_rebuild(
        Tables(spark, folder), create_scratch_lake(spark), as_of, *settings
    )
